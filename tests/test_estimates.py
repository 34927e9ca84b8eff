"""Check that each estimate is within its documented error bound of the exact result."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postloom.analytics import estimates, queries
from tests.support import read_records, rows


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def group_values_by_key(data_dir, key_fn, value_column):
    groups = defaultdict(list)
    for record in read_records(data_dir, "wh_tweets"):
        groups[key_fn(record)].append(record[value_column])
    return groups


def test_distinct_authors(spark, data_dir):
    daily_authors = group_values_by_key(
        data_dir, lambda row: (row["search_query"], row["created_at"].date()), "user_id"
    )
    authors_by_period = defaultdict(list)
    for (search_query, day), authors in daily_authors.items():
        first_day = min(
            other_day
            for other_query, other_day in daily_authors
            if other_query == search_query
        )
        for period in (
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("all", first_day),
        ):
            authors_by_period[search_query, *period] += authors
    result = {
        row[:3]: row[3:]
        for row in rows(queries.approx_distinct_authors(spark, data_dir))
    }
    assert result == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for key, ids in authors_by_period.items()
    }


def test_audience_overlap(spark, data_dir):
    audiences = group_values_by_key(
        data_dir, lambda row: row["search_query"], "user_id"
    )
    result = rows(queries.approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in result) == list(combinations(sorted(audiences), 2))
    for query_a, query_b, intersection_size, union_size in result:
        a = set(audiences[query_a])
        b = set(audiences[query_b])
        assert (intersection_size, union_size) == pytest.approx(
            (len(a & b), len(a | b)), abs=max(2, 0.05 * len(a | b))
        )
        assert 0 <= intersection_size <= union_size


def test_author_sketches_stay_accurate_at_high_cardinality(spark):
    tweets_df = spark.range(600_000).selectExpr(
        "string(id div 300000) AS search_query",
        "string(id - id div 300000 * 100000) AS user_id",
        "timestamp_ntz '2023-04-03' + make_dt_interval(int(id % 7)) AS created_at",
    )
    assert rows(estimates.estimate_audience_overlap(tweets_df))[0][2:] == pytest.approx(
        (100_000, 500_000), abs=25_000
    )
    weekly_df = estimates.estimate_audience_by_period(
        estimates.daily_audiences(tweets_df)
    ).filter("grain = 'week'")
    assert [
        authors for (authors,) in rows(weekly_df.select("authors"))
    ] == pytest.approx([300_000] * 2, rel=0.05)


def test_like_quantiles(spark, data_dir):
    groups = group_values_by_key(
        data_dir, lambda row: (row["search_query"], row["sentiment"]), "like_count"
    )
    result = rows(queries.approx_like_quantiles(spark, data_dir))
    expected_keys = [
        (*group, percentile) for group in groups for percentile in (50, 90, 99)
    ]
    assert sorted(row[:3] for row in result) == sorted(expected_keys)
    for search_query, sentiment, percentile, n_records, value in result:
        likes = groups[search_query, sentiment]
        assert n_records == len(likes) and value in likes
        assert (
            sum(like_count < value for like_count in likes)
            <= (percentile / 100 + 0.005) * n_records
        )
        assert (
            sum(like_count <= value for like_count in likes)
            >= (percentile / 100 - 0.005) * n_records
        )


def test_like_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    tweets_df = spark.range(1_000_000).selectExpr(
        "'' AS search_query", "'' AS sentiment", "int(id) AS like_count"
    )
    result = rows(
        estimates.estimate_like_quantiles(tweets_df, [50, 90, 99]).select("like_count")
    )
    assert sorted(value for (value,) in result) == pytest.approx(
        [500_000, 900_000, 990_000], abs=2_500
    )


def assert_heavy_hitters(result, exact_counts):
    total = exact_counts.total()
    reported = {tag: stats for tag, *stats in rows(result)}
    assert {
        tag for tag, count in exact_counts.items() if count >= 0.005 * total
    } <= set(reported)
    for tag, (estimate, total_records) in reported.items():
        assert (
            exact_counts[tag] >= 0.004 * total
            and abs(estimate - exact_counts[tag]) <= 0.001 * total
        )
        assert total_records == total


@pytest.mark.parametrize("adaptive", [True, False])
def test_heavy_hashtags(spark, data_dir, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    exact_counts = Counter(
        row["tag"] for row in read_records(data_dir, "wh_hashtags") if row["tag"]
    )
    assert_heavy_hitters(queries.approx_heavy_hashtags(session, data_dir), exact_counts)


def test_heavy_hashtags_with_long_tail_exceeding_sketch_capacity(spark):
    bucket = F.col("id") % 2000
    tag = (
        F.when(bucket < 10, "just heavy")
        .when(bucket < 17, "too light")
        .otherwise(F.col("id").cast("string"))
    )
    hashtags_df = spark.range(400_000).select(tag.alias("tag"))
    assert_heavy_hitters(
        estimates.find_frequent_tags(hashtags_df, 0.005),
        Counter(tag for (tag,) in rows(hashtags_df)),
    )
