"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join only when both inputs come directly from a shuffle. An input that was just
    aggregated by the join key, as most lookup tables are, keeps its partitioning and silently disables the
    optimization. Joining on the keys plus their hash forces a shuffle on both sides. An input that Spark
    measures as small is still broadcast. For outer, semi and anti joins, pass the skewed input as ``left``.
    """
    key_hash = F.xxhash64(*keys)
    left = left.withColumn("_spread", key_hash)
    right = right.withColumn("_spread", key_hash)
    return left.join(right, [*keys, "_spread"], how).drop("_spread")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key occurs in ``right``, without fan-out."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_semi").select(
        *left.columns
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key does not occur in ``right``."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_anti").select(
        *left.columns
    )


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count per non-null key. Uses a join because a window would send a hot key to a single task."""
    group_sizes = df.groupBy(key).agg(F.count("*").alias(output_col))
    return skew_join(df, group_sizes, [key], "left").select(*df.columns, output_col)


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` that are not in ``right``, using null-safe equality on the columns of ``left``.

    Rows are compared by digest, so only the digests of ``right`` are shuffled.
    """
    timestamp_options = {
        name: "yyyy-MM-dd HH:mm:ss.SSSSSS"
        for name in ("timestampFormat", "timestampNTZFormat")
    }
    digest = F.unhex(
        F.sha2(
            F.to_json(F.struct(*left.columns), timestamp_options | {"timeZone": "UTC"}),
            256,
        )
    )
    right_digests = right.select(digest.alias("_digest"))
    return (
        left.withColumn("_digest", digest)
        .join(right_digests, "_digest", "left_anti")
        .drop("_digest")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
