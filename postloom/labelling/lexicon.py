"""Classifiers backed by a table of token weights with columns ``task``, ``label``, ``token`` and ``weight``.

A label's score is the sum of its weights over a text's tokens, plus a bias stored as the weight of the empty
token. Hand-built lexicons and the models from :mod:`postloom.learning` share this format.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from postloom.functions.text import lower_for_matching, words
from postloom.labelling.labeller import Scorer, TextBatch
from postloom.operators.bounded import broadcast_if_small, collect_bounded
from postloom.operators.ranking import min_row_per_key

MAX_WEIGHTS = 10_000_000


@dataclass(frozen=True)
class LexiconClassifier:
    """A classifier backed by one task's weight matrix. Labels are sorted, so ties are broken lexicographically."""

    labels: Sequence[str]
    tokens: Sequence[str]
    weights: np.ndarray
    base: np.ndarray

    @classmethod
    def from_table(cls, table: pa.Table) -> "LexiconClassifier":
        labels = sorted(table["label"].unique().to_pylist())
        tokens = sorted({"", *table["token"].unique().to_pylist()})
        token_indices = pc.index_in(table["token"], pa.array(tokens)).to_numpy()
        label_indices = pc.index_in(table["label"], pa.array(labels)).to_numpy()
        matrix = np.zeros((len(tokens), len(labels)))
        matrix[token_indices, label_indices] = table["weight"].to_numpy()
        return cls(labels, tokens[1:], weights=matrix[1:], base=matrix[0])

    def load(self) -> Scorer:
        vocabulary = pa.array(self.tokens, pa.string())

        def score(batch: TextBatch) -> np.ndarray:
            vocab_indices = pc.index_in(batch.words.flatten(), vocabulary)
            text_indices = (
                pc.list_parent_indices(batch.words)
                .filter(vocab_indices.is_valid())
                .to_numpy()
            )
            token_indices = vocab_indices.drop_null().to_numpy()
            sums = [
                np.bincount(text_indices, column[token_indices], minlength=len(batch))
                for column in self.weights.T
            ]
            return self.base + np.column_stack(sums)

        return score


def build_lexicon_classifiers(lexicon: DataFrame) -> dict[str, LexiconClassifier]:
    """Build one classifier per task from a table of weights."""
    table = collect_bounded(
        lexicon.select("task", "label", "token", "weight"), MAX_WEIGHTS, "word weights"
    )
    tasks = table["task"].unique().to_pylist()
    return {
        task: LexiconClassifier.from_table(table.filter(pc.field("task") == task))
        for task in tasks
    }


def polarity(posts: DataFrame, lexicon: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the polarity score, ``matched`` token count and sentiment label, grouped by ``keys``.

    The score is positive minus negative weights over the full text. No Python UDF is needed: tokens are joined
    to the weights map-side, and only one row per post is shuffled.
    """
    signed_weight = F.when(F.col("label") == POSITIVE, 1).otherwise(-1) * F.col(
        "weight"
    ).cast("long")
    token_polarities = (
        lexicon.filter(
            (F.col("task") == "sentiment") & F.col("label").isin(POSITIVE, NEGATIVE)
        )
        .groupBy("token")
        .agg(F.sum(signed_weight).alias("polarity"))
    )
    scored_df = (
        posts.select(*keys, F.explode_outer(words(F.col("text"))).alias("token"))
        .join(broadcast_if_small(token_polarities), "token", "left")
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.sum("polarity")).alias("score"),
            F.count("polarity").alias("matched"),
        )
    )
    label = (
        F.when(F.col("score") > 0, POSITIVE)
        .when(F.col("score") < 0, NEGATIVE)
        .otherwise(NEUTRAL)
    )
    return scored_df.withColumn("sentiment", label)


def locate_entities(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return every entity token with its offsets in code points. Expects one post per ``tweet_id``."""
    candidates = lexicon.filter("task = 'entity' AND weight > 0 AND token <> ''")
    top_entities = min_row_per_key(
        candidates.selectExpr("token", "-weight AS cost", "label AS entity"), ["token"]
    )
    # Splitting on each non-letter character lets a token's offset be derived from the preceding tokens' lengths.
    # Doing this within short chunks keeps the cost linear in the text length.
    chunks = F.regexp_extract_all("text", F.lit("(?s).{1,256}[A-Za-z]*"), 0)
    preceding_window = (
        Window.partitionBy("tweet_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        posts.select("tweet_id", F.posexplode(chunks).alias("part", "stretch"))
        .withColumn(
            "offset",
            F.zeroifnull(F.sum(F.length("stretch")).over(preceding_window)).cast("int"),
        )
        .withColumn("pieces", F.split(lower_for_matching(F.col("stretch")), "[^a-z]"))
        .select("*", F.posexplode_outer("pieces").alias("at", "token"))
        .join(broadcast_if_small(top_entities), "token")
        .withColumn(
            "start",
            F.expr("length(array_join(slice(pieces, 1, at + 1), ' ')) - length(token)"),
        )
        .selectExpr(
            "tweet_id",
            "offset + start AS start_pos",
            "offset + start + length(token) AS end_pos",
            "substring(stretch, start + 1, length(token)) AS surface",
            "entity",
        )
    )
