"""Helpers for passing arbitrary input columns through an operator and evaluating expressions once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_rows(df: DataFrame, *working_cols: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions and select ``working_cols`` next to it."""
    return df.select(F.struct("*").alias("row"), *working_cols)


def unwrap_rows(df: DataFrame) -> DataFrame:
    return df.select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row for ``body``. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), body)[0]
