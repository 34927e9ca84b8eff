"""Select the top rows per group, reducing map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    tie_breakers = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *tie_breakers)).alias("_winner")
    )
    return aggregated.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the other columns. Nulls sort lowest."""
    return _extreme_per_key(df, keys, order_by, F.max)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum row per key by ``order_by``, breaking ties on the other columns. Nulls sort lowest."""
    return _extreme_per_key(df, keys, order_by, F.min)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a ``rank`` column after the group columns.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task applies the limit before the
    shuffle, so a skewed group is never sent to a single partition in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, rank.alias("rank"), *other_cols).filter(
        F.col("rank") <= limit
    )
