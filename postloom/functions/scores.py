"""Column expressions over arrays of classifier scores, with one score per label."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def best_label(scores: Column, labels: Sequence[str]) -> Column:
    """Return the highest-scoring label, or null if there are no scores. Ties resolve to the first label."""
    return F.get(
        F.lit(list(labels)),
        F.array_position(scores, F.array_max(scores)).cast("int") - 1,
    )


def top_score_margin(scores: Column) -> Column:
    """Return the difference between the two highest scores."""
    return F.array_max(scores) - F.get(F.sort_array(scores, asc=False), 1)


def log_total(scores: Column) -> Column:
    """Compute log-sum-exp without overflow on long texts; ``exp(score - log_total)`` gives the probability."""
    return F.aggregate(
        scores,
        F.lit(float("-inf")),
        lambda acc, score: F.greatest(acc, score) + F.log1p(F.exp(-F.abs(acc - score))),
    )


def explode_label_scores(scores: Column, labels: Sequence[str]) -> Column:
    """Generate one row with ``label`` and ``score`` per label."""
    return F.inline(
        F.arrays_zip(F.lit(list(labels)).alias("label"), scores.alias("score"))
    )
