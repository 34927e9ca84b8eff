"""Test that streaming results are independent of input order, batching, restarts and replays."""

import random
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from postloom.sources.inputs import stream_table
from postloom.sources.schemas import PAYLOAD, RAW_ID
from postloom.streaming import duckdb_sql, queries
from postloom.streaming.job import STATE_SETTINGS
from postloom.streaming.monitors import (
    AuthorSentimentStream,
    LabelWindowStream,
    TagSentiment,
)
from tests import brute_force
from tests.odd_tables import LEXICON
from tests.support import (
    api_post,
    assert_same_rows,
    make_export_row,
    page,
    read_records,
    rows,
    run_sql,
    tweet,
    write_tables,
)

NUM_BATCHES = 3


def delete_last_commit(out_dir):
    """Delete each checkpoint's last commit to simulate a crash after the sink write and force a batch replay."""
    for commits_dir in out_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            (path.name for path in commits_dir.iterdir() if path.name.isdigit()),
            key=int,
        )
        for filename in (last_batch_id, f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


def run_batches_with_restarts(spark, job, source_dir, tables, tmp_path):
    """Run the job on randomly ordered batches, restarting for each and simulating a crash after the second."""
    table_records = {table: read_records(source_dir, table) for table in tables}
    for records in table_records.values():
        random.Random(0).shuffle(records)
    input_dir = write_tables(tmp_path / "inbox", label_lexicon=LEXICON)
    for batch_idx in range(NUM_BATCHES):
        write_tables(
            input_dir,
            **{
                table: records[batch_idx::NUM_BATCHES]
                for table, records in table_records.items()
            },
        )
        result_df = job(spark, input_dir, out_dir=f"{tmp_path}/out")
        if batch_idx == 1:
            delete_last_commit(tmp_path / "out")
    return result_df


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (queries.stream_api_to_warehouse, ["raw_api_pages"]),
        (queries.stream_user_upsert, ["raw_api_pages"]),
        (queries.stream_label_windows, ["wh_tweets"]),
        (queries.stream_late_posts, ["raw_dataset_rows"]),
        (queries.stream_hashtag_sentiment, ["wh_tweets", "wh_hashtags"]),
        (queries.stream_dominant_sentiment, ["wh_tweets"]),
    ],
)
def test_restarts_and_replays_do_not_change_the_result(
    spark, odd_dir, tmp_path, job, tables
):
    expected = run_sql(odd_dir, getattr(duckdb_sql, job.__name__.upper()))
    assert_same_rows(
        run_batches_with_restarts(spark, job, odd_dir, tables, tmp_path), expected
    )


def test_json_landing_writes_each_record_exactly_once(spark, odd_dir, tmp_path):
    posts_by_sync = defaultdict(list)
    for record in read_records(odd_dir, "source_records"):
        if record["source_format"] == "json":
            posts_by_sync[record["sync_no"]].append(
                brute_force.parse_json_post(record["body"])
            )
    expected = [
        (
            sync,
            len(posts) - posts.count(None),
            posts.count(None),
            len({post["id"] for post in posts if post} - {None}),
        )
        for sync, posts in posts_by_sync.items()
    ]
    assert_same_rows(
        run_batches_with_restarts(
            spark, queries.stream_json_landing, odd_dir, ["source_records"], tmp_path
        ),
        expected,
    )


def test_dedupe_emits_each_post_once_and_unchanged(spark, odd_dir, tmp_path):
    candidates_by_key = defaultdict(list)
    for record in read_records(odd_dir, "raw_dataset_rows"):
        if (post := record[PAYLOAD]) and post["status_id"] is not None:
            candidate = (
                record[RAW_ID],
                post["user_id"],
                post["text"],
                post["favorite_count"],
            )
            candidates_by_key[record["collection_name"], post["status_id"]].append(
                candidate
            )
    actual = rows(
        run_batches_with_restarts(
            spark, queries.stream_dedupe_posts, odd_dir, ["raw_dataset_rows"], tmp_path
        )
    )
    assert sorted(row[:2] for row in actual) == sorted(candidates_by_key)
    assert all(row[2:] in candidates_by_key[row[:2]] for row in actual)


def test_streams_quarantine_invalid_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        label_lexicon=LEXICON,
        raw_api_pages=[page(1, [api_post("1"), api_post("2", likes=None)])],
        raw_dataset_rows=[
            make_export_row(1, "a", "3"),
            make_export_row(2, "a", "4", created_at="soon"),
        ],
    )
    queries.stream_api_to_warehouse(spark, data_dir, out_dir=f"{tmp_path}/api")
    queries.stream_late_posts(spark, data_dir, out_dir=f"{tmp_path}/late")
    bad_posts_df, bad_timestamps_df = (
        spark.read.parquet(f"{tmp_path}/{job}/quarantine") for job in ("api", "late")
    )
    assert rows(bad_posts_df.select("tweet_id", "reasons")) == [
        ("2", ["missing_count"])
    ]
    assert rows(bad_timestamps_df.select("created_at", "reason")) == [
        ("soon", "bad_posting_time")
    ]


def test_closed_windows_drop_late_rows(spark, tmp_path):
    for days in ([1, 9], [1, 9]):
        data_dir = write_tables(
            tmp_path,
            wh_tweets=[tweet("1", created_at=datetime(2023, 4, day)) for day in days],
        )
        windows_df = queries.stream_label_windows(
            spark, data_dir, out_dir=f"{tmp_path}/out", close_after="2 days"
        )
    daily_df = windows_df.filter("grain = 'day'").select("window_start", "records")
    assert rows(daily_df) == [(datetime(2023, 4, 1), 1), (datetime(2023, 4, 9), 2)]


@pytest.mark.parametrize(
    ("forget_after", "passed_on"), [("1 day", "12"), ("1 millisecond", "112")]
)
def test_dedupe_emits_duplicate_only_after_state_expires(
    spark, tmp_path, forget_after, passed_on
):
    for i, tweet_id in enumerate("121"):
        data_dir = write_tables(
            tmp_path, raw_dataset_rows=[make_export_row(i, "a", tweet_id)]
        )
        result_df = queries.stream_dedupe_posts(
            spark, data_dir, out_dir=f"{tmp_path}/out", forget_after=forget_after
        )
    assert rows(result_df.select("tweet_id")) == [(tweet_id,) for tweet_id in passed_on]


def test_author_sentiment_writes_only_changed_authors(spark, tmp_path):
    job = AuthorSentimentStream(spark, f"{tmp_path}/out")
    for batch in (
        [tweet("1", "same"), tweet("2", "moved")],
        [tweet("1", "same"), tweet("3", "moved")],
    ):
        job.catch_up(
            stream_table(spark, write_tables(tmp_path, wh_tweets=batch), "wh_tweets")
        )
    assert rows(job.authors.written_in(1).select("user_id", "votes")) == [("moved", 2)]


def test_author_sentiment_does_not_read_previous_batch_output(spark, tmp_path):
    job = AuthorSentimentStream(spark, f"{tmp_path}/out")
    first_batch = [tweet(str(i), f"author {i}") for i in range(3000)]
    job.catch_up(
        stream_table(spark, write_tables(tmp_path, wh_tweets=first_batch), "wh_tweets")
    )
    original_contents = {
        path: path.read_bytes() for path in tmp_path.glob("out/authors/*/*.parquet")
    }
    # Corrupt the existing output files so that any attempt to read them fails.
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    job.catch_up(
        stream_table(
            spark,
            write_tables(tmp_path, wh_tweets=[tweet("new", "author 1")]),
            "wh_tweets",
        )
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert rows(job.read().filter("votes > 1").select("user_id", "votes")) == [
        ("author 1", 2)
    ]


def test_tag_join_spreads_skewed_key_across_partitions(spark, tmp_path):
    partition_sizes = []

    class TagSentimentStreamSpy(TagSentiment):
        def _count(self, joined_df, batch_id):
            partition_sizes.extend(
                count
                for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
            )

    tags = [{"tweet_id": "1", "tag": str(i)} for i in range(1000)]
    data_dir = write_tables(tmp_path, wh_tweets=[tweet("1")], wh_hashtags=tags)
    streams = (
        stream_table(spark, data_dir, table) for table in ("wh_tweets", "wh_hashtags")
    )
    TagSentimentStreamSpy(spark, f"{tmp_path}/out").catch_up(*streams)
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 700


def test_tag_join_replicates_posts_only_to_buckets_with_their_tags(spark, tmp_path):
    posts = [tweet(str(i)) for i in range(100)]
    tags = [{"tweet_id": str(i), "tag": f"tag {i}"} for i in range(10)]
    data_dir = write_tables(tmp_path, wh_tweets=posts, wh_hashtags=tags)
    job = TagSentiment(spark, f"{tmp_path}/out")
    [query] = job.start(
        *(
            stream_table(spark, data_dir, table)
            for table in ("wh_tweets", "wh_hashtags")
        )
    )
    query.awaitTermination()
    operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    num_join_state_rows = sum(
        operator.numRowsUpdated
        for operator in operators
        if "Join" in operator.operatorName
    )
    assert len(posts) < num_join_state_rows <= len(posts) + 3 * len(tags)
    assert job.read().count() == len(tags)


def test_late_tags_and_labels_join_earlier_rows_exactly_once(spark, tmp_path):
    tag_names = [f"tag {i}" for i in range(40)]
    batches = [
        (
            [tweet("1"), tweet("1"), tweet(None), tweet("untagged")],
            [("2", "early"), (None, "no post"), ("1", "")],
        ),
        (
            [tweet("2", created_at=None, sentiment=None)],
            [("1", tag_names[0]), ("1", tag_names[0]), ("1", None)],
        ),
        ([], [("1", tag) for tag in tag_names]),
        (
            [tweet("1"), tweet("1", sentiment="positive")],
            [("2", "early"), ("3", "unmatched")],
        ),
    ]
    for posts, tags in batches:
        hashtags = [{"tweet_id": tweet_id, "tag": tag} for tweet_id, tag in tags]
        data_dir = write_tables(tmp_path, wh_tweets=posts, wh_hashtags=hashtags)
        result_df = queries.stream_hashtag_sentiment(
            spark, data_dir, out_dir=f"{tmp_path}/out"
        )
    expected = [
        (date(2023, 4, 1), tag, sentiment, 1)
        for tag in tag_names
        for sentiment in ("neutral", "positive")
    ]
    assert_same_rows(result_df, [*expected, (None, "early", None, 1)])


def test_running_stream_processes_new_files_without_leaking_session_config(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, wh_tweets=[])
    job = LabelWindowStream(spark, f"{tmp_path}/out")
    [query] = job.start(
        stream_table(spark, data_dir, "wh_tweets"), every="100 milliseconds"
    )
    try:
        for expected_count in (1, 2):
            write_tables(tmp_path, wh_tweets=[tweet("1")])
            query.processAllAvailable()
            assert rows(job.read().select("grain", "records")) == [
                ("day", expected_count),
                ("hour", expected_count),
            ]
        assert any(
            "rocksdb" in metric
            for metric in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)
