"""Partitioning helpers for workloads whose cost is not reflected in their input size."""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 4_000_000


def default_partition_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def partition_count_for_rows(spark: SparkSession, num_rows: float) -> int:
    """Return a partition count high enough to sort or aggregate ``num_rows`` narrow rows in memory."""
    return max(default_partition_count(spark), math.ceil(num_rows / ROWS_PER_TASK))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin across all cores. AQE would coalesce a small but expensive input into too few tasks."""
    return df.repartition(default_partition_count(df.sparkSession))
