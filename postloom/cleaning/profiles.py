"""Deduplicate profile snapshots to the latest record for each user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from postloom.operators.ranking import max_row_per_key

# Snapshots have no timestamp, so order by tweet_count, which only increases. The other columns break ties.
RECENCY_COLUMNS = ("tweet_count", "followers_count", "following_count", "listed_count")


def filter_rankable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with non-null ``user_id`` and ``tweet_count``, both of which are required for ranking."""
    return snapshots.filter("user_id IS NOT NULL AND tweet_count IS NOT NULL")


def fill_missing_description(snapshots: DataFrame) -> DataFrame:
    """Replace null descriptions with an empty string so the many profiles without one are not rejected."""
    return snapshots.fillna("", ["description"])


def get_latest_profiles(
    snapshots: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest snapshot for each user, optionally within each group defined by ``group_cols``."""
    return max_row_per_key(
        filter_rankable_snapshots(snapshots), [*group_cols, "user_id"], RECENCY_COLUMNS
    )
