"""Helpers for building small test tables and comparing results."""

import math
import uuid
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from postloom.sources.schemas import (
    INPUT_SCHEMAS,
    LANDED_AT,
    PAYLOAD,
    PAYLOAD_HASH,
    POST_COUNTS,
    RAW_ID,
    USER_COUNTS,
)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table under ``folder``."""
    for name, records in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name]))
        # Write then rename so streaming queries never see a partial file; Spark skips underscore-prefixed names.
        pq.write_table(table, table_dir / "_partial")
        (table_dir / "_partial").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**/*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', hive_types_autocast = false)"
            )
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )
    return sorted(
        map(tuple, records),
        key=lambda row: [
            f"{v + 0.0:.6e}" if isinstance(v, float) else repr(v) for v in row
        ],
    )


def assert_same_rows(actual, expected) -> None:
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_with_stage_metrics[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, list]:
    """Run ``action`` and return its result with the metrics for each stage of its Spark jobs."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        result = action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(tag),
    )
    # Long-running sessions evict skipped stages from the status store first; they did no I/O, so omitting them is safe.
    retained_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        {stage_id for job in jobs for stage_id in job.stageIds},
    )
    return result, list(map(context.statusStore().lastStageAttempt, retained_stage_ids))


def run_with_disk_io[Result](
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Run ``action`` and return its result with the total shuffle write, disk spill and output bytes."""
    result, stages = run_with_stage_metrics(spark, action)
    return result, sum(
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in stages
    )


def make_envelope(number: int, payload: dict | None, **columns) -> dict:
    metadata = {
        RAW_ID: f"{number:024x}",
        PAYLOAD_HASH: f"hash{number}",
        LANDED_AT: "2023-05-02T06:00:00.007Z",
    }
    return {**metadata, PAYLOAD: payload, **columns}


def api_post(
    tweet_id: str | None, text: str | None = "good", likes: int | None = 0, **overrides
) -> dict:
    metrics = {**dict.fromkeys(POST_COUNTS, 0), "like_count": likes}
    defaults = {
        "author_id": "u1",
        "created_at": "2023-05-01T10:00:00.5Z",
        "lang": "en",
        "public_metrics": metrics,
    }
    return {"id": tweet_id, "text": text, **defaults, **overrides}


def api_user(
    user_id: str | None, tweet_count: int | None, name: str | None = "Ann"
) -> dict:
    metrics = {**dict.fromkeys(USER_COUNTS, 1), "tweet_count": tweet_count}
    return {
        "id": user_id,
        "name": name,
        "username": "ann",
        "description": None,
        "public_metrics": metrics,
    }


def page(number: int, posts: list | None = None, users: list | None = None) -> dict:
    return make_envelope(number, {"data": posts, "includes": {"users": users}})


def make_export_row(
    number: int, collection: str, status_id: str | None, **overrides
) -> dict:
    count_columns = "retweet_count favorite_count followers_count friends_count statuses_count listed_count".split()
    defaults = {
        "user_id": "u1",
        "created_at": "2023-05-01 10:00:00",
        "lang": "en",
        "text": "good",
    }
    payload = {
        "status_id": status_id,
        "name": "Ann",
        "screen_name": "ann",
        **defaults,
        **dict.fromkeys(count_columns, 1),
    }
    return make_envelope(number, {**payload, **overrides}, collection_name=collection)


def tweet(tweet_id: str, user_id: str = "u1", **overrides) -> dict:
    metadata = {
        "source": "dataset",
        "search_query": "movie",
        "created_at": datetime(2023, 4, 1),
        "language": "en",
    }
    labels = {
        "sentiment": "neutral",
        "emotion": "joy",
        "topic": "music",
        "entity": "person",
    }
    post = {
        "tweet_id": tweet_id,
        "user_id": user_id,
        "text": "good",
        **dict.fromkeys(POST_COUNTS, 0),
    }
    return {**post, **metadata, **labels, **overrides}
