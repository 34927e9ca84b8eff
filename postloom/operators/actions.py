"""Helpers for collecting metrics from Spark actions and running actions concurrently."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

MAX_CONCURRENT_ACTIONS = 8

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")


def observe(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Collect the row count and ``metrics`` during the next action, without an extra pass over the data."""
    observation = Observation()
    aggregates = (value.alias(name) for name, value in metrics.items())
    return (
        rows.observe(observation, F.expr("count(*) AS rows"), *aggregates),
        observation,
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` for each item concurrently, so that straggler tasks do not leave the cluster idle.

    All actions run to completion even if one fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
