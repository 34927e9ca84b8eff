"""Truncate lineage by writing intermediate results to the cluster's shared storage.

A materialized table survives executor loss. Unlike a checkpoint, it also gives the planner accurate size
statistics, whereas estimates propagated through iterative joins grow without bound.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from postloom.operators.actions import observe
from postloom.sources.folders import scratch_scope, create_temporary_folder

STEPS_PER_WRITE = 5


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to temporary storage and read them back, for reuse or to truncate lineage."""
    return _write_and_reload(rows, create_temporary_folder(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate tables."""
    folder = create_temporary_folder(spark)
    with scratch_scope(spark):
        return _write_and_reload(compute(), folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the observed ``metrics``, including the row count as ``rows``."""
    observed, observation = observe(rows, **metrics)
    return materialize(observed), observation.get


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
) -> DataFrame:
    """Apply ``step`` for a fixed number of iterations. It must read its input only once.

    Several iterations run as one query plan, so the tables they all join are shuffled once per plan.
    """
    for iteration in range(num_iterations):
        if iteration and iteration % STEPS_PER_WRITE == 0:
            state = materialize(state)
        state = step(state)
    return state
