"""Streaming aggregations for the dashboard's live counts. Late rows update their event-time window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from postloom.cleaning import dataset
from postloom.functions.times import (
    explode_time_grains,
    to_epoch_hour,
    hour_start,
    parse_time,
    seconds_between,
)
from postloom.sources.schemas import LANDED_AT, LONG, STRING, TIME, fields, record
from postloom.sources.snapshots import SnapshotTable, UpsertTable
from postloom.streaming.job import (
    AggregateTable,
    AppendTable,
    StreamJob,
    deduplicate_stream,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
TAG_SALTS = 8
# Per-author label counts use a frequent-items sketch, which is exact up to several times this many labels.
MAX_LABELS = 1000


class LabelWindowStream(StreamJob):
    """Count records per search and sentiment. State holds hourly counts, which are rolled up to days on read.

    ``close_after`` sets a watermark delay: older hourly windows are evicted from state and their late rows dropped.
    """

    def __init__(self, spark: SparkSession, path: str, close_after: str | None = None):
        super().__init__(spark, path)
        self.close_after = close_after
        keys = record({"hour": TIME}, fields("search_query sentiment"))
        self.hourly = AggregateTable(
            spark, f"{path}/hourly", keys, record(records=LONG)
        )

    def writers(self, tweets: DataFrame) -> dict[str, DataStreamWriter]:
        keys = [
            hour_start(F.col("created_at")).alias("hour"),
            "search_query",
            "sentiment",
        ]
        if self.close_after:
            # Watermarks require a time zone-aware timestamp.
            event_time = F.timestamp_seconds(
                to_epoch_hour(F.col("created_at")).cast("long") * SECONDS_PER_HOUR
            )
            tweets = tweets.withColumn("instant", event_time).withWatermark(
                "instant", self.close_after
            )
            keys.append(F.window("instant", "1 hour"))
        return {
            "hourly": self.hourly.writer(
                tweets.groupBy(*keys).agg(F.count("*").alias("records"))
            )
        }

    def read(self) -> DataFrame:
        windows = self.hourly.read().select(
            "*", explode_time_grains(F.col("hour"), "window_start")
        )
        groups = windows.groupBy("grain", "window_start", "search_query", "sentiment")
        return groups.agg(F.sum("records").alias("records"))


class FreshnessStream(StreamJob):
    """Count on-time and late-arriving raw rows per collection and posting hour."""

    def __init__(
        self, spark: SparkSession, path: str, late_after_seconds: int = SECONDS_PER_DAY
    ):
        super().__init__(spark, path)
        self.late_after_seconds = late_after_seconds
        self.delays = AggregateTable(
            spark,
            f"{path}/delays",
            keys=record(collection_name=STRING, hour_start=TIME),
            values=record(fields("on_time_rows late_rows max_delay_seconds", LONG)),
        )
        self.quarantine = AppendTable(
            spark,
            f"{path}/quarantine",
            record(fields("raw_id collection_name created_at landed_at reason")),
        )

    def writers(self, raw_df: DataFrame) -> dict[str, DataStreamWriter]:
        delays_df = (
            dataset.flatten(raw_df)
            .withColumnRenamed(LANDED_AT, "landed_at")
            .withColumn("posted", parse_time(F.col("created_at")))
            .withColumn(
                "delay",
                seconds_between(F.col("posted"), parse_time(F.col("landed_at"))),
            )
        )
        is_late = F.col("delay") > self.late_after_seconds
        counts = (
            delays_df.filter("delay IS NOT NULL")
            .groupBy("collection_name", hour_start(F.col("posted")).alias("hour_start"))
            .agg(
                F.count_if(~is_late).alias("on_time_rows"),
                F.count_if(is_late).alias("late_rows"),
                F.max("delay").alias("max_delay_seconds"),
            )
        )
        reason = F.when(F.isnull("posted"), "bad_posting_time").otherwise(
            "bad_landing_time"
        )
        invalid_df = delays_df.filter("delay IS NULL").withColumn("reason", reason)
        return {
            "delays": self.delays.writer(counts),
            "quarantine": self.quarantine.writer(invalid_df),
        }

    def read(self) -> DataFrame:
        return self.delays.read()


class TagSentiment(StreamJob):
    """Count daily posts per hashtag and sentiment using a stream-stream join of posts and hashtags.

    Both sides are buffered in the join state. They are deduplicated first, so each match is emitted exactly
    once and the per-batch counts can be summed.

    Spark cannot split skewed keys in a stream-stream join, so a post's tags are salted across ``salts`` buckets.
    Each post is buffered once and replicated to a bucket only when that bucket gets its first tag. That join sees
    at most ``salts`` tag-side rows per post, regardless of tag count. ``salts`` must not change for a checkpoint.
    """

    _GROUP = record({"day": DateType()}, fields("tag sentiment"))

    def __init__(self, spark: SparkSession, path: str, salts: int = TAG_SALTS):
        super().__init__(spark, path)
        self.salts = salts
        storage = SnapshotTable(
            spark, f"{path}/increments", record(self._GROUP, batch_id=LONG, posts=LONG)
        )
        self.increments = UpsertTable(
            storage, [*self._GROUP.names, "batch_id"], ["posts"]
        )

    def writers(
        self, tweets: DataFrame, hashtags: DataFrame
    ) -> dict[str, DataStreamWriter]:
        posts = tweets.select(
            "tweet_id", F.col("created_at").cast("date").alias("day"), "sentiment"
        )
        tags = hashtags.filter("tag <> ''")
        salt = F.pmod(F.hash("tag"), self.salts)
        salted_key = ["tweet_id", "salt"]
        used_salts = deduplicate_stream(
            tags.withColumn("salt", salt).select(*salted_key), salted_key
        )
        posts = deduplicate_stream(posts, posts.columns).join(used_salts, "tweet_id")
        tags = deduplicate_stream(tags, tags.columns).withColumn("salt", salt)
        joined_df = posts.join(tags, salted_key)
        return {"increments": joined_df.writeStream.foreachBatch(self._count)}

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(*self._GROUP.names).agg(F.count("*").alias("posts"))
        self.increments.upsert(
            counts.withColumn("batch_id", F.lit(batch_id).cast("long"))
        )

    def read(self) -> DataFrame:
        return (
            self.increments.read()
            .groupBy(*self._GROUP.names)
            .agg(F.sum("posts").alias("posts"))
        )


class AuthorSentimentStream(StreamJob):
    """Track each author's most frequent sentiment, counting a post once per label even if it is redelivered.

    State holds label counts per author, so each micro-batch writes the changed authors without reading any table.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.authors = AggregateTable(
            spark,
            f"{path}/authors",
            keys=record(user_id=STRING),
            values=record(
                sentiment=STRING, sentiment_votes=LONG, votes=LONG, last_at=TIME
            ),
        )

    def writers(self, tweets: DataFrame) -> dict[str, DataStreamWriter]:
        dedup_keys = ["user_id", "tweet_id", "sentiment"]
        votes = deduplicate_stream(tweets.select(*dedup_keys), dedup_keys)
        # Duplicates are not counted as votes, but can still advance the author's latest timestamp.
        events = votes.unionByName(
            tweets.select("user_id", "created_at"), allowMissingColumns=True
        )
        # current_timestamp() is constant within a micro-batch and stable across replays, so it identifies the batch.
        timestamped_df = events.withColumn(
            "batch", F.unix_micros(F.current_timestamp())
        )
        vote_filter = "FILTER (WHERE tweet_id IS NOT NULL)"
        author_stats = timestamped_df.groupBy("user_id").agg(
            F.expr(
                f"approx_top_k(sentiment, {MAX_LABELS + 1}, {10 * MAX_LABELS}) {vote_filter} AS tally"
            ),
            F.count("tweet_id").alias("votes"),
            F.expr(f"max(batch) {vote_filter} AS voted_in"),
            F.expr("max(struct(created_at, -batch AS minus_batch)) AS latest"),
            F.max("batch").alias("seen_in"),
        )
        top_sentiment = F.expr(
            f"""if(size(tally) > {MAX_LABELS}, raise_error('An author has over {MAX_LABELS} sentiment labels'),
                   array_min(transform(tally, entry -> struct(-entry.count AS minus_votes, entry.item AS label))))"""
        )
        changed_authors = author_stats.filter(
            "seen_in IN (voted_in, -latest.minus_batch)"
        ).select(
            "user_id",
            top_sentiment["label"].alias("sentiment"),
            (-top_sentiment["minus_votes"]).alias("sentiment_votes"),
            "votes",
            F.col("latest.created_at").alias("last_at"),
        )
        return {"authors": self.authors.writer(changed_authors)}

    def read(self) -> DataFrame:
        return self.authors.read()
