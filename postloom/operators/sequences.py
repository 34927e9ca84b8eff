"""Distributed ``lag`` for groups too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.operators.lineage import materialize
from postloom.operators.partitions import default_partition_count


def pair_with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the preceding row with the same key as the struct ``previous``, dropping the first row of each key.

    ``order_by`` must be unique within a key. The data is range-partitioned by key and sort order, which splits
    a hot key across as many partitions as needed. The lag is computed within each partition; a second pass
    over only the first and last row of each partition handles the partition boundaries.
    """
    sort_cols = [*keys, *order_by]
    row_struct = F.struct(*df.columns)
    num_partitions = num_partitions or default_partition_count(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *sort_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    partition_window = Window.partitionBy("_range").orderBy(*sort_cols)
    # Range bounds are sampled, so materialize to ensure both branches below see the same partitioning.
    lagged = materialize(
        partitioned.repartitionById(num_partitions, "_range").select(
            *df.columns,
            F.lag(row_struct).over(partition_window).alias("previous"),
            (F.row_number().over(partition_window) == 1).alias("_first"),
            F.lead("_range").over(partition_window).isNull().alias("_last"),
        )
    )
    boundary_rows = (
        lagged.filter("_first OR _last")
        .withColumn("previous", F.lag(row_struct).over(Window.orderBy(*sort_cols)))
        .filter("_first")
    )
    same_key = F.struct(*keys) == F.struct(*(f"previous.{key}" for key in keys))
    return (
        lagged.filter("NOT _first")
        .unionByName(boundary_rows)
        .filter(F.col("previous").isNotNull() & same_key)
        .drop("_first", "_last")
    )
