"""Upsert newly landed snapshots into tables that keep one current row per user or post."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postloom.cleaning.profiles import (
    RECENCY_COLUMNS,
    get_latest_profiles,
    fill_missing_description,
)
from postloom.cleaning.validation import validate_not_null
from postloom.operators.joins import union_all
from postloom.operators.ranking import max_row_per_key
from postloom.sources.checked_store import is_valid_row
from postloom.sources.schemas import (
    ENGAGEMENT_COUNTS,
    INT,
    RAW_LOCATION,
    STRING,
    USER,
    fields,
    record,
)
from postloom.sources.snapshots import MergeTable, SnapshotTable

STORED = "stored"


class CurrentUsers:
    """Table of each user's latest complete profile, with the ``origin`` that supplied it in the last merge."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergeTable(
            spark,
            f"{path}/users",
            record(USER, origin=STRING),
            "user_id",
            {"origin": STORED},
        )
        self.rejected = SnapshotTable(
            spark,
            f"{path}/rejected",
            record(USER, origin=STRING, reasons=ArrayType(STRING)),
        )

    def seed(self, snapshots: DataFrame) -> None:
        """Initialize the table from historical snapshots if it does not exist."""
        self.table.seed(get_latest_profiles(snapshots))

    def merge(self, snapshots_by_origin: Mapping[str, DataFrame]) -> dict[str, int]:
        """Upsert snapshots and return the total ``rows`` and the ``inserted``, ``updated`` and ``rejected`` counts.

        The profile with the highest post count is kept. Ties go to the existing profile, then to the origin
        listed first. Map-side aggregation handles users with many snapshots, the comparison reads only two
        columns of the existing table, and only inserts and updates are written.
        """
        validated = union_all(
            validate_not_null(fill_missing_description(snapshots), USER).withColumn(
                "origin", F.lit(origin)
            )
            for origin, snapshots in snapshots_by_origin.items()
        )
        rejected_count = self.rejected.append(validated.filter(~is_valid_row()))["rows"]

        origin_priority = -F.array_position(
            F.lit(list(snapshots_by_origin)), F.col("origin")
        )
        candidates = (
            validated.filter(is_valid_row())
            .drop("reasons")
            .withColumn("trust", origin_priority)
        )
        order_by = [
            RECENCY_COLUMNS[0],
            "trust",
            *RECENCY_COLUMNS[1:],
            "name",
            "username",
            "description",
        ]
        existing = self.table.read().select(
            "user_id",
            F.col(RECENCY_COLUMNS[0]).alias("to_beat"),
            F.lit(True).alias("known"),
        )
        joined = max_row_per_key(candidates, ["user_id"], order_by).join(
            existing, "user_id", "left"
        )
        upserts = joined.filter(
            F.isnull("to_beat") | (F.col(RECENCY_COLUMNS[0]) > F.col("to_beat"))
        )
        counts = self.table.merge(
            upserts, inserted=F.count_if(F.isnull("known")), updated=F.count("known")
        )
        return {**counts, "rows": self.table.read().count(), "rejected": rejected_count}


class CurrentCounts:
    """Table of each post's latest engagement counts, with the ``action`` applied by the last merge."""

    def __init__(self, spark: SparkSession, path: str):
        schema = record(
            fields("tweet_id"), dict.fromkeys(ENGAGEMENT_COUNTS, INT), action=STRING
        )
        self.table = MergeTable(
            spark, path, schema, "tweet_id", {"action": "unchanged"}
        )

    def seed(self, posts: DataFrame) -> None:
        """Initialize the table if it does not exist, using each post's highest counts since fetch order is unknown."""
        self.table.seed(
            max_row_per_key(posts.select("tweet_id", *ENGAGEMENT_COUNTS), ["tweet_id"])
        )

    def merge(self, snapshots: DataFrame) -> dict[str, int]:
        """Upsert each post's last fetched counts, even if lower, and return the ``inserted`` and ``updated`` totals."""
        complete = snapshots.select(
            "tweet_id", *RAW_LOCATION.names, *ENGAGEMENT_COUNTS
        ).dropna()
        latest = max_row_per_key(complete, ["tweet_id"], RAW_LOCATION.names)
        existing = self.table.read().select(
            "tweet_id", F.struct(*ENGAGEMENT_COUNTS).alias("old")
        )
        upserts = latest.join(existing, "tweet_id", "left").filter(
            ~F.struct(*ENGAGEMENT_COUNTS).eqNullSafe(F.col("old"))
        )
        action = F.when(F.isnull("old"), "inserted").otherwise("updated")
        return self.table.merge(
            upserts.select("tweet_id", *ENGAGEMENT_COUNTS, action.alias("action")),
            **{
                name: F.count_if(F.col("action") == name)
                for name in ("inserted", "updated")
            },
        )
