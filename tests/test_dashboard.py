import shutil
from datetime import datetime

import pytest

from postloom.dashboard import queries
from postloom.dashboard.filters import Filter
from postloom.dashboard.refresh import get_chart_store
from postloom.dashboard.workbench import Workbench
from postloom.graph.queries import top_interactions
from postloom.plans.warehouse import open_warehouse
from postloom.sources.schemas import CHILD_SCHEMAS, USER_COUNTS
from tests.support import executed_plan, rows, tweet, write_tables


def test_filters_apply_only_to_charts_in_scope(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        wh_tweets=[
            tweet("1", like_count=5),
            tweet("1", like_count=6),
            tweet("2", language="es", topic="film"),
        ],
        wh_urls=[
            {"tweet_id": tweet_id, "display_url": f"{tweet_id}.example"}
            for tweet_id in "12"
        ],
    )
    filters = [
        {"column": "like_count", "between": [5, 6], "charts": ["links"]},
        {
            "column": "language",
            "one_of": ["es"],
            "except_charts": ["links", "language"],
        },
    ]
    result = queries.filtered_dashboard(
        spark, data_dir, charts=["topic", "language", "links"], filters=filters
    )
    assert rows(result) == [
        ("language", "en", 2),
        ("language", "es", 1),
        ("links", "1.example", 1),
        ("topic", "film", 1),
    ]


def test_user_and_child_table_filters_apply_to_all_views(spark, tmp_path):
    def make_profile(user_id, tweet_count, followers):
        counts = dict.fromkeys(USER_COUNTS, followers) | {"tweet_count": tweet_count}
        return {
            "user_id": user_id,
            "name": "",
            "username": "",
            "description": "",
            **counts,
        }

    data_dir = write_tables(
        tmp_path,
        wh_tweets=[tweet("1", "risen"), tweet("2", "fallen"), tweet("3", "risen")],
        wh_users=[
            make_profile("risen", 1, 5),
            make_profile("risen", 2, 500),
            make_profile("fallen", 1, 500),
            make_profile("fallen", 2, 5),
        ],
        wh_hashtags=[{"tweet_id": tweet_id, "tag": "a"} for tweet_id in "112"],
        wh_mentions=[
            {"tweet_id": tweet_id, "user_id": f"seen in {tweet_id}", "username": ""}
            for tweet_id in "123"
        ],
        wh_annotations=[
            {"tweet_id": tweet_id, "type": "Person", "annotation": tweet_id}
            for tweet_id in "1123"
        ],
    )
    filters = [
        {"dataset": "users", "column": "followers_count", "between": [100, None]},
        {
            "dataset": "hashtags",
            "column": "tag",
            "equals": "a",
            "except_charts": ["top_posts"],
        },
    ]

    def run_filtered(job, *columns, **options):
        return rows(job(spark, data_dir, filters=filters, **options).select(*columns))

    assert run_filtered(queries.records_overview, "records") == [(1,)]
    assert run_filtered(queries.filtered_dashboard, "records", charts=["topic"]) == [
        (1,)
    ]
    assert run_filtered(queries.top_users, "user_id", "posts") == [("risen", 1)]
    assert run_filtered(queries.top_posts, "tweet_id") == [("1",), ("3",)]
    assert run_filtered(top_interactions, "mentioned_id") == [("seen in 1",)]
    assert run_filtered(queries.annotation_sunbursts, "records") == [(2,)] * 3


def test_saved_chart_runs_by_name_with_predicate_pushdown(spark, tmp_path):
    day_like_pairs = [(2, 1), (2, 2), (2, 10), (2, 99), (3, 4), (9, 7), (9, 0)]
    posts = [
        tweet("1", created_at=datetime(2023, 4, day), like_count=likes)
        for day, likes in day_like_pairs
    ]
    data_dir = write_tables(tmp_path, wh_tweets=posts)
    out_dir = f"{tmp_path}/charts"
    chart = {
        "dataset": "likes",
        "grain": "week",
        "time_column": "at",
        "metrics": {"middle": ["median", "likes"], "all": ["sum", "likes"]},
        "filters": [{"column": "likes", "between": [1, 10]}],
    }
    datasets = {"likes": "SELECT created_at AS at, like_count AS likes FROM tweets"}
    queries.custom_charts(
        spark, data_dir, out_dir=out_dir, charts={"weekly": chart}, datasets=datasets
    )

    # Copy the directory to simulate a new session with no virtual datasets registered in its catalog.
    points_df = queries.custom_charts(
        spark, data_dir, out_dir=shutil.copytree(out_dir, f"{out_dir}2"), run=["weekly"]
    )
    assert (
        "PushedFilters: [IsNotNull(like_count), GreaterThanOrEqual(like_count,1)"
        in executed_plan(points_df)
    )
    assert rows(points_df) == [
        ("weekly", datetime(2023, 3, 27), "all", 13.0),
        ("weekly", datetime(2023, 3, 27), "middle", 2.0),
        ("weekly", datetime(2023, 4, 3), "all", 11.0),
        ("weekly", datetime(2023, 4, 3), "middle", 5.5),
    ]


@pytest.mark.parametrize("tests", [{}, {"equals": 1, "one_of": [1]}])
def test_filter_requires_exactly_one_predicate(tests):
    with pytest.raises(ValueError, match="exactly one"):
        Filter("like_count", **tests)


def test_refresh_overwrites_previous_results(spark, odd_dir, empty_dir, tmp_path):
    store = get_chart_store(spark, str(tmp_path))
    queries.dashboard_refresh(spark, odd_dir, out_dir=str(tmp_path))
    hourly_rows = rows(
        store.read()
        .filter("chart = 'sentiment_hour'")
        .select("period_start", "category")
    )
    assert (datetime(2023, 3, 12, 2), "negative") in hourly_rows
    queries.dashboard_refresh(spark, empty_dir, out_dir=str(tmp_path))
    assert store.read().isEmpty()


def test_saved_dataset_reflects_source_table_inserts(spark, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path), ["hashtags"])
    workbench = Workbench(warehouse)
    workbench.save(
        "tag_counts", "SELECT tag, count(*) AS uses FROM hashtags GROUP BY tag"
    )
    for expected_count in (1, 2):
        warehouse.insert(
            "hashtags",
            spark.createDataFrame([("1", "it's")], CHILD_SCHEMAS["hashtags"]),
        )
        assert rows(
            workbench.query("SELECT uses FROM tag_counts WHERE tag = :tag", tag="it's")
        ) == [(expected_count,)]
    assert not spark.catalog.tableExists("tag_counts")
