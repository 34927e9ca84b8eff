"""Streaming ingestion, deduplication and load jobs that reuse the batch validation and flattening logic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from postloom.cleaning import api, dataset
from postloom.cleaning.profiles import (
    RECENCY_COLUMNS,
    get_latest_profiles,
    fill_missing_description,
)
from postloom.cleaning.validation import VALIDATED_POST_SCHEMA, validate_posts
from postloom.ingest.landing import RecordFormat, wrap_in_envelopes, raw_store
from postloom.labelling.labeller import Labeller
from postloom.operators.ranking import max_row_per_key
from postloom.sources.checked_store import is_valid_row
from postloom.sources.schemas import (
    INT,
    LABELLED_POST,
    RAW_LOCATION,
    STRING,
    USER,
    fields,
    record,
)
from postloom.sources.snapshots import SnapshotTable, UpsertTable
from postloom.streaming.job import AppendTable, StreamJob, deduplicate_stream


class Landing(StreamJob):
    """Wrap source records in envelopes and store each exactly once, as either accepted or rejected."""

    def __init__(self, spark: SparkSession, path: str, record_format: RecordFormat):
        super().__init__(spark, path)
        self.record_format = record_format
        self.store = raw_store(spark, f"{path}/raw", record_format)

    def writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "raw": self.store.stream_writer(
                wrap_in_envelopes(records, self.record_format)
            )
        }

    def read(self) -> DataFrame:
        return self.store.read()


class CurrentPosts(StreamJob):
    """Label and upsert the latest valid snapshot of each post from API pages.

    Snapshots are ordered by their location in the raw store, so the result is independent of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labeller: Labeller,
        language: str = api.LANGUAGE,
    ):
        super().__init__(spark, path)
        self.labeller = labeller
        self.language = language
        storage = SnapshotTable(
            spark, f"{path}/posts", record(LABELLED_POST, RAW_LOCATION)
        )
        self.posts = UpsertTable(storage, ["tweet_id"], RAW_LOCATION.names)
        self.quarantine = AppendTable(
            spark,
            f"{path}/quarantine",
            record(RAW_LOCATION, VALIDATED_POST_SCHEMA, reasons=ArrayType(STRING)),
        )

    def writers(self, pages: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = validate_posts(
            api.extract_post_snapshots(pages).filter(F.col("language") == self.language)
        )
        return {
            "posts": validated_df.filter(is_valid_row()).writeStream.foreachBatch(
                self._upsert
            ),
            "quarantine": self.quarantine.writer(validated_df.filter(~is_valid_row())),
        }

    def _upsert(self, valid_df: DataFrame, batch_id: int) -> None:
        latest_df = max_row_per_key(
            valid_df.drop("reasons", "raw_created_at"), ["tweet_id"], RAW_LOCATION.names
        )
        self.posts.upsert(self.labeller.label(latest_df))

    def read(self) -> DataFrame:
        return self.posts.read().select(*LABELLED_POST.names)


class CurrentProfiles(StreamJob):
    """Upsert each user's latest profile from API pages. A late-arriving older profile never replaces a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.users = UpsertTable(
            SnapshotTable(spark, f"{path}/users", USER), ["user_id"], RECENCY_COLUMNS
        )

    def writers(self, pages: DataFrame) -> dict[str, DataStreamWriter]:
        snapshots = fill_missing_description(api.extract_user_snapshots(pages)).select(
            *USER.names
        )
        return {"users": snapshots.writeStream.foreachBatch(self._upsert)}

    def _upsert(self, snapshots: DataFrame, batch_id: int) -> None:
        self.users.upsert(get_latest_profiles(snapshots))

    def read(self) -> DataFrame:
        return self.users.read()


class UniquePosts(StreamJob):
    """Deduplicate export rows by collection and post ID, and append them to a table.

    ``forget_after`` is a TTL that bounds state size. Duplicates that arrive after it expires are not removed.
    """

    def __init__(self, spark: SparkSession, path: str, forget_after: str | None = None):
        super().__init__(spark, path)
        self.forget_after = forget_after
        schema = record(
            fields("collection_name tweet_id raw_id user_id text"), like_count=INT
        )
        self.posts = AppendTable(spark, f"{path}/posts", schema)

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        posts = (
            dataset.flatten(raw_df)
            .filter("tweet_id IS NOT NULL")
            .select(*self.posts.schema.names)
        )
        return {
            "posts": self.posts.writer(
                deduplicate_stream(
                    posts, ["collection_name", "tweet_id"], self.forget_after
                )
            )
        }

    def read(self) -> DataFrame:
        return self.posts.read()
