"""Run a streaming job over all available data in a directory and return its output table.

Scheduled runs that share an ``out_dir`` are incremental: each processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.ingest.landing import JsonFormat
from postloom.labelling.registry import LEXICON_CHARS, Models, build_labeller
from postloom.sources.checked_store import ACCEPTED, REJECTED
from postloom.sources.folders import resolve_output_folder
from postloom.sources.inputs import stream_table
from postloom.sources.schemas import PAYLOAD, LABEL_TASKS
from postloom.streaming.loads import CurrentPosts, CurrentProfiles, Landing, UniquePosts
from postloom.streaming.monitors import (
    AuthorSentimentStream,
    FreshnessStream,
    LabelWindowStream,
    TagSentiment,
)


def stream_json_landing(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest JSON records added since the last run and return per-sync counts for the whole landing table."""
    job = Landing(
        spark, resolve_output_folder(spark, "json_landing", out_dir), JsonFormat()
    )
    landing_df = job.catch_up(stream_table(spark, data_dir, "source_records")).read()
    return landing_df.groupBy("sync_no").agg(
        F.count_if(F.col("outcome") == ACCEPTED).alias("landed"),
        F.count_if(F.col("outcome") == REJECTED).alias("rejected"),
        F.count_distinct(f"{PAYLOAD}.id").alias("distinct_ids"),
    )


def stream_api_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    models: Models = None,
    lexicon_chars: int | None = LEXICON_CHARS,
) -> DataFrame:
    """Flatten, validate and label posts from incoming API pages, keeping one current row per post."""
    labeller = build_labeller(spark, data_dir, models, lexicon_chars)
    job = CurrentPosts(
        spark, resolve_output_folder(spark, "live_posts", out_dir), labeller
    )
    posts_df = job.catch_up(stream_table(spark, data_dir, "raw_api_pages")).read()
    return posts_df.select(
        "tweet_id", "user_id", "created_at", "like_count", *LABEL_TASKS
    )


def stream_user_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest profile for each user from the API pages, regardless of arrival order."""
    job = CurrentProfiles(spark, resolve_output_folder(spark, "live_users", out_dir))
    return job.catch_up(stream_table(spark, data_dir, "raw_api_pages")).read()


def stream_dedupe_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Deduplicate exported posts within each collection, including late-arriving duplicates."""
    job = UniquePosts(
        spark, resolve_output_folder(spark, "unique_posts", out_dir), forget_after
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_dataset_rows")).read()


def stream_label_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    close_after: str | None = None,
) -> DataFrame:
    """Count records per search and sentiment in hourly and daily windows, using posting time as event time."""
    job = LabelWindowStream(
        spark, resolve_output_folder(spark, "label_windows", out_dir), close_after
    )
    return job.catch_up(stream_table(spark, data_dir, "wh_tweets")).read()


def stream_late_posts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Monitor export freshness by counting rows that arrived over a day late, per collection and posting hour."""
    job = FreshnessStream(spark, resolve_output_folder(spark, "freshness", out_dir))
    return job.catch_up(stream_table(spark, data_dir, "raw_dataset_rows")).read()


def stream_hashtag_sentiment(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute daily sentiment per hashtag from a stream-stream join of posts and their hashtags."""
    job = TagSentiment(spark, resolve_output_folder(spark, "tag_sentiment", out_dir))
    return job.catch_up(
        stream_table(spark, data_dir, "wh_tweets"),
        stream_table(spark, data_dir, "wh_hashtags"),
    ).read()


def stream_dominant_sentiment(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update each author's sentiment counts and dominant sentiment as labelled posts arrive."""
    job = AuthorSentimentStream(
        spark, resolve_output_folder(spark, "author_sentiment", out_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "wh_tweets")).read()
