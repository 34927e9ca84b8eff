"""Run any set of text classifiers over a batch or stream of posts, in one pass and without a shuffle."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postloom.functions.scores import best_label
from postloom.operators.workers import once_per_worker
from postloom.sources.schemas import DOUBLE, record


class TextBatch:
    """A batch of non-null texts. Tokenization is cached and shared across classifiers."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def words(self) -> pa.ListArray:
        """Tokenize each text into lowercase ASCII words. The first and last tokens may be empty."""
        return pc.split_pattern_regex(pc.ascii_lower(self.texts), "[^a-z]+")


Scorer = Callable[[TextBatch], np.ndarray]


class Classifier(Protocol):
    """A text classifier. It is pickled and sent to executors, so expensive initialization belongs in :meth:`load`."""

    labels: Sequence[str]

    def load(self) -> Scorer:
        """Build the scorer. Called once per Python worker.

        The scorer returns a matrix of shape ``(num_texts, num_labels)``. The highest score determines the label.
        """


@dataclass(frozen=True)
class Labeller:
    """Apply one classifier per task to the ``text`` column. Null texts get null scores and labels.

    Classifiers receive the full text unless ``max_chars`` sets a limit, in code points, for their task.
    The column itself is never truncated.
    """

    classifiers: Mapping[str, Classifier]
    max_chars: Mapping[str, int] = field(default_factory=dict)

    def only(self, *tasks: str) -> "Labeller":
        return replace(
            self, classifiers={task: self.classifiers[task] for task in tasks}
        )

    def truncated(self) -> Column:
        """Return a boolean column that is true where the text exceeds any classifier's input limit."""
        limit = min(
            (
                self.max_chars[task]
                for task in self.classifiers
                if task in self.max_chars
            ),
            default=None,
        )
        return F.coalesce(F.length("text") > F.lit(limit), F.lit(False))

    def with_scores(self, posts: DataFrame) -> DataFrame:
        """Add one label column per task, and a ``scores`` struct with each task's score for every label."""
        labels = {
            task: best_label(F.col("scores")[task], model.labels)
            for task, model in self.classifiers.items()
        }
        return posts.withColumn("scores", self._scoring_function("text")).withColumns(
            labels
        )

    def label(self, posts: DataFrame) -> DataFrame:
        """Add or replace one label column per task."""
        return self.with_scores(posts).drop("scores")

    @cached_property
    def _scoring_function(self) -> Callable[[str], Column]:
        scorers = {
            task: once_per_worker(f"classifier {task}", model.load)
            for task, model in self.classifiers.items()
        }
        limits = {task: self.max_chars.get(task) for task in scorers}

        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                full_texts = texts.fill_null("")
                inputs = {
                    limit: TextBatch(
                        full_texts
                        if limit is None
                        else pc.utf8_slice_codeunits(full_texts, 0, limit)
                    )
                    for limit in set(limits.values())
                }
                scores = [
                    _to_list_array(
                        scorers[task]()(inputs[limits[task]]), texts.is_null()
                    )
                    for task in scorers
                ]
                yield pa.StructArray.from_arrays(scores, list(scorers))

        return F.arrow_udf(
            score_texts, record(dict.fromkeys(scorers, ArrayType(DOUBLE)))
        )


def _to_list_array(matrix: np.ndarray, null_mask: pa.Array) -> pa.ListArray:
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel(), pa.float64()), mask=null_mask
    )
