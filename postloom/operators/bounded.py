"""Row-limited collect and broadcast helpers. All collection to the driver goes through this module."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a small DataFrame, such as settings or a model, raising if it exceeds ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"Expected at most {limit:,} {description}")
    return table


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate a narrow ``df`` and mark it for broadcast; above ``limit`` rows, fall back to a shuffle join."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(table, df.schema))


def create_local_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small DataFrame that has size statistics for the planner and can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
