"""Store token ids in Arrow IPC files as record batches of fixed-length sequences.

Documents are concatenated in ``doc_id`` order and packed into sequences across document boundaries. Row schema:

* ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit ids if the vocabulary requires them;
* ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file's last sequence;
* ``doc_ids`` and ``doc_ends``: the documents that end in this sequence, and their exclusive end offsets within it.

Files are uncompressed and have a batch index in the footer, so readers can memory-map them for zero-copy random
access to sequences. Each task attempt writes to unique file names. Only files listed in the folder's
``manifest`` table are part of the dataset; Spark commits the manifest once all tasks have succeeded.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.llm import files
from postloom.llm.arrays import as_list_array
from postloom.llm.texts import iter_chunk_slices
from postloom.llm.tokenizing import (
    CHUNK_BYTES,
    Encoder,
    serialize_ids,
    broadcast_encoder,
)
from postloom.operators.partitions import repartition_evenly, default_partition_count
from postloom.sources.folders import Folder

SEQUENCE_LENGTH = 2048
BATCH_TOKENS = 1 << 20
FILE_TOKENS = 1 << 28

_MANIFEST_SCHEMA = (
    "task int, number int, file string, n_docs long, n_tokens long, n_sequences long"
)

EncodedBatch = tuple[pa.Array, pa.ListArray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, write the token ids to a new ``folder`` and return its manifest.

    Files roll over at a document boundary after about ``file_tokens`` tokens. Null or empty text is encoded as
    just the EOS token. Null ``doc_id`` values sort first. Rows with duplicate ids are all written, ordered by a
    hash of their text. Empty input produces an empty manifest. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    output_folder = Folder(spark, folder)
    output_folder.create()
    folder_uri = output_folder.uri
    get_encoder = broadcast_encoder(spark, tokenizer_file, eos_token_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, group in groupby(
            _encode(batches, get_encoder(), file_tokens), key=lambda item: item[0]
        ):
            file_name = (
                f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.arrow"
            )
            counts = _write_file(
                f"{folder_uri}/{file_name}",
                (batch for _, batch in group),
                get_encoder().id_type,
                sequence_length,
            )
            entry = {
                "task": pa.array([partition_id], pa.int32()),
                "number": pa.array([file_index], pa.int32()),
                "file": [file_name],
            }
            yield pa.record_batch(
                entry | {column: [count] for column, count in counts.items()}
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    input_df = docs.select(F.col("doc_id").cast("long"), "text")
    sorted_df = input_df.repartitionByRange(
        default_partition_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its counts and its global ``first_token`` and ``first_sequence`` offsets."""
    preceding_files = Window.orderBy("task", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_columns = {
        f"first_{unit}": F.coalesce(F.sum(f"n_{unit}s").over(preceding_files), F.lit(0))
        for unit in ("token", "sequence")
    }
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumns(offset_columns)
        .drop("task", "number")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (global token offset) and ``ids`` (little-endian 32-bit ints)."""
    folder_uri = Folder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["first_token"]
            for doc_ids, token_ids in TokenFile(
                f"{folder_uri}/{entry['file']}"
            ).documents():
                offsets = start + token_ids.offsets.to_numpy().astype(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": offsets[:-1],
                        "ids": serialize_ids(token_ids),
                    }
                )
                start = offsets[-1]

    manifest_df = repartition_evenly(
        read_manifest(spark, folder).select("file", "first_token")
    )
    return manifest_df.mapInArrow(read_partition, "doc_id long, start long, ids binary")


class TokenFile:
    """Random-access reader of one file's sequences, for use in a data loader. Local files are memory-mapped."""

    def __init__(self, uri: str):
        self._reader = pa.ipc.open_file(files.open_seekable(uri))
        self._batch_rows = int(self._reader.schema.metadata[b"batch_rows"])

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return (
            last_batch_index * self._batch_rows
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of a sequence as zero-copy views of the file."""
        batch_index, row_index = divmod(range(len(self))[number], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[EncodedBatch]:
        """Yield the documents that end in each record batch, in stored order."""
        pending_tokens = []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            sequence_length = batch["input_ids"].type.list_size
            row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            doc_ends = (
                sum(map(len, pending_tokens))
                + row_indices * sequence_length
                + batch["doc_ends"].flatten().to_numpy()
            )
            pending_tokens.append(
                batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
            )
            if len(doc_ends):
                token_ids = pa.concat_arrays(pending_tokens)
                yield batch["doc_ids"].flatten(), as_list_array(
                    np.append(0, doc_ends), token_ids
                )
                pending_tokens = [token_ids[doc_ends[-1] :]]


def _encode(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, file_tokens: int
) -> Iterator[tuple[int, EncodedBatch]]:
    """Yield batches of tokenized documents, each paired with the index of its output file within the task."""
    token_count = 0
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
            doc_ids = batch["doc_id"][chunk]
            token_ids = encoder.encode(batch["text"][chunk])
            offsets = token_count + token_ids.offsets.to_numpy().astype(np.int64)
            file_indices, start_rows = np.unique(
                offsets[:-1] // file_tokens, return_index=True
            )
            for file_index, doc_slice in zip(
                file_indices.tolist(),
                map(slice, start_rows, [*start_rows[1:], len(token_ids)]),
            ):
                yield file_index, (doc_ids[doc_slice], token_ids[doc_slice])
            token_count = offsets[-1]


def _write_file(
    uri: str, batches: Iterable[EncodedBatch], id_type: pa.DataType, seq_len: int
) -> dict[str, int]:
    batch_rows = max(BATCH_TOKENS // seq_len, 1)
    fields = {
        "input_ids": pa.list_(id_type, seq_len),
        "attention_mask": pa.list_(pa.bool_(), seq_len),
        "doc_ids": pa.list_(pa.int64()),
        "doc_ends": pa.list_(pa.int32()),
    }
    schema = pa.schema(fields, {"batch_rows": str(batch_rows)})
    counts = dict.fromkeys(["n_docs", "n_tokens", "n_sequences"], 0)
    with files.create(uri) as sink, pa.ipc.new_file(sink, schema) as writer:
        for tokens, doc_ids, doc_ends in _cut(batches, batch_rows * seq_len):
            n_rows = -(-len(tokens) // seq_len)
            list_offsets = np.searchsorted(
                doc_ends, seq_len * np.arange(n_rows + 1), "right"
            )
            columns = [
                pa.FixedSizeListArray.from_arrays(
                    np.pad(tokens, (0, n_rows * seq_len - len(tokens))), seq_len
                ),
                pa.FixedSizeListArray.from_arrays(
                    np.arange(n_rows * seq_len, dtype=np.int32) < len(tokens), seq_len
                ),
                as_list_array(list_offsets, doc_ids),
                as_list_array(
                    list_offsets, ((doc_ends - 1) % seq_len + 1).astype(np.int32)
                ),
            ]
            writer.write_batch(pa.record_batch(columns, schema))
            counts["n_docs"] += len(doc_ids)
            counts["n_tokens"] += len(tokens)
            counts["n_sequences"] += n_rows
    return counts


def _cut(
    batches: Iterable[EncodedBatch], chunk_size: int
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Yield ``chunk_size``-token chunks and any remainder, with the ids and end offsets of documents ending in each."""
    tokens = np.zeros(0, np.uint16)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.zeros(0, np.int64)
    for batch_doc_ids, token_ids in batches:
        doc_ends = np.append(
            doc_ends,
            len(tokens)
            + np.cumsum(token_ids.value_lengths().to_numpy(), dtype=np.int64),
        )
        tokens = np.append(tokens, token_ids.flatten().to_numpy())
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        while len(tokens) >= chunk_size:
            n_completed = np.searchsorted(doc_ends, chunk_size, "right")
            yield tokens[:chunk_size], doc_ids[:n_completed], doc_ends[:n_completed]
            tokens = tokens[chunk_size:]
            doc_ids = doc_ids[n_completed:]
            doc_ends = doc_ends[n_completed:] - chunk_size
    if len(tokens):
        yield tokens, doc_ids, doc_ends
