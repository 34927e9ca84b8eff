"""Validate rows against the warehouse schema. Invalid rows are flagged in ``reasons`` and never fail the batch."""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.cleaning.dataset import with_absent_counts
from postloom.functions.times import parse_time
from postloom.sources.schemas import POST_COUNTS, STRING, TYPED_POST, record

LANGUAGE_CODE_LENGTH = 2
POST_REJECTION_REASONS = (
    "missing_id",
    "missing_author",
    "missing_text",
    "missing_count",
    "bad_time",
    "bad_language",
)
VALIDATED_POST_SCHEMA = record(TYPED_POST, raw_created_at=STRING)


def reasons(failure_conditions: Mapping[str, Column]) -> Column:
    """Return an array column with the names of the failed checks, in order."""
    return F.array_remove(
        F.array(
            *(
                F.when(cond, name).otherwise("")
                for name, cond in failure_conditions.items()
            )
        ),
        "",
    )


def validate_posts(
    posts: DataFrame, time_parser: Callable[[Column], Column] = parse_time
) -> DataFrame:
    """Convert posts from either source to warehouse types, adding ``reasons`` and the unparsed ``raw_created_at``."""
    typed_posts = with_absent_counts(posts).withColumns(
        {
            "raw_created_at": F.col("created_at"),
            "created_at": time_parser(F.col("created_at")),
        }
    )
    failure_conditions = (
        F.isnull("tweet_id"),
        F.isnull("user_id"),
        F.isnull("text"),
        reduce(or_, map(F.isnull, POST_COUNTS)),
        F.isnull("created_at"),
        ~F.length("language").eqNullSafe(LANGUAGE_CODE_LENGTH),
    )
    return typed_posts.withColumn(
        "reasons",
        reasons(dict(zip(POST_REJECTION_REASONS, failure_conditions, strict=True))),
    )


def validate_not_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and flag nulls in ``reasons``, since the warehouse does not allow them."""
    failure_conditions = {f"missing_{name}": F.isnull(name) for name in schema.names}
    return df.select(*schema.names, reasons(failure_conditions).alias("reasons"))


def rejection_reason_counts() -> dict[str, Column]:
    """Return aggregate expressions that count the posts with each rejection reason."""
    return {
        reason: F.count_if(F.array_contains("reasons", reason))
        for reason in POST_REJECTION_REASONS
    }
