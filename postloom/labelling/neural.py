"""Pre-trained neural text classifiers in ONNX format. Executors need ``onnxruntime`` and ``tokenizers``."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

from postloom.labelling.labeller import Scorer, TextBatch
from postloom.sources.folders import Folder

MAX_MODEL_BYTES = 1 << 30
# Maps the standard input names of exported transformer models to tokenizer Encoding attributes.
_MODEL_INPUTS = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}


@dataclass(frozen=True)
class OnnxClassifier:
    """A sequence classifier whose first output holds one logit per label.

    Texts that exceed the model's input length are split into windows of ``max_tokens``. The score is the
    length-weighted average of the windows' logits, so the full text contributes.
    """

    labels: Sequence[str]
    model: Broadcast
    tokenizer: Broadcast
    pad_id: int = 0
    max_tokens: int = 512
    windows_per_call: int = 32

    @classmethod
    def from_folder(
        cls, spark: SparkSession, path: str, **settings: int
    ) -> "OnnxClassifier":
        """Read ``model.onnx``, ``tokenizer.json`` and ``config.json`` (with ``id2label``) from a model folder."""
        folder = Folder(spark, path)
        if folder.size("model.onnx") + folder.size("tokenizer.json") > MAX_MODEL_BYTES:
            raise ValueError(
                f"The model in {path} is larger than {MAX_MODEL_BYTES:,} bytes"
            )
        config = json.loads(folder.read("config.json"))
        return cls(
            labels=[
                config["id2label"][index]
                for index in sorted(config["id2label"], key=int)
            ],
            model=spark.sparkContext.broadcast(folder.read("model.onnx")),
            tokenizer=spark.sparkContext.broadcast(
                folder.read("tokenizer.json").decode()
            ),
            pad_id=config.get("pad_token_id") or 0,
            **settings,
        )

    def load(self) -> Scorer:
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(self.model.value, options)
        input_attrs = {
            model_input.name: _MODEL_INPUTS[model_input.name]
            for model_input in session.get_inputs()
        }
        tokenizer = Tokenizer.from_str(self.tokenizer.value)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_text_tokens = self.max_tokens - tokenizer.num_special_tokens_to_add(False)

        def encode_windows(text: str) -> list:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            encoding.truncate(max_text_tokens)
            first_window = tokenizer.post_process(encoding)
            return [first_window, *first_window.overflowing]

        def compute_logits(windows: list) -> np.ndarray:
            padded_length = max(1, *map(len, windows))
            for window in windows:
                window.pad(padded_length, pad_id=self.pad_id)
            feed = {
                name: np.array([getattr(w, attr) for w in windows], np.int64)
                for name, attr in input_attrs.items()
            }
            return session.run(None, feed)[0]

        def score(batch: TextBatch) -> np.ndarray:
            pending = [
                (i, window)
                for i, text in enumerate(batch.texts.to_pylist())
                for window in encode_windows(text)
            ]
            # Batch windows of similar length together to minimize padding.
            pending.sort(key=lambda entry: len(entry[1]))
            logit_sums = np.zeros((len(batch), len(self.labels)))
            lengths = np.zeros((len(batch), 1))
            for start in range(0, len(pending), self.windows_per_call):
                text_indices, windows = map(
                    list,
                    zip(*pending[start : start + self.windows_per_call], strict=True),
                )
                weights = np.array([[max(len(window), 1)] for window in windows])
                np.add.at(logit_sums, text_indices, compute_logits(windows) * weights)
                np.add.at(lengths, text_indices, weights)
            return logit_sums / lengths

        return score
