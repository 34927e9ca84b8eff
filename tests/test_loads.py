"""Tests for cleaning and load jobs: stored output, idempotency, failure recovery and invalid input."""

import json
import os
from datetime import datetime
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postloom.catalog import get_all_jobs
from postloom.cleaning import api
from postloom.cleaning import queries as cleaning
from postloom.labelling.labeller import Labeller
from postloom.plans import duckdb_sql, loads, queries
from postloom.plans.merges import CurrentUsers
from postloom.plans.sweep import Sweep
from postloom.plans.warehouse import open_warehouse
from postloom.sources.formats import FileFormat
from postloom.sources.inputs import read_table
from postloom.sources.schemas import PAYLOAD, USER, SchemaMismatchError
from postloom.sources.searches import Search, read_searches
from tests.classifiers import FailingClassifier
from tests.odd_tables import LEXICON
from tests.support import (
    api_post,
    api_user,
    assert_same_rows,
    make_export_row,
    page,
    read_records,
    rows,
    run_sql,
    tweet,
    run_with_stage_metrics,
    write_tables,
)


def stored(spark, location):
    return {
        name: rows(table)
        for name, table in open_warehouse(spark, str(location)).tables().items()
    }


def test_api_load_populates_star_schema_and_quarantine(spark, tmp_path):
    entities = {
        "hashtags": [{"tag": "a"}, {"tag": None}],
        "mentions": [{"id": "u2", "username": "bo"}],
        "urls": [{"display_url": "a.example"}],
        "annotations": [
            {"probability": prob, "type": "Person", "normalized_text": f"{prob}"}
            for prob in (0.9, 0.91)
        ],
    }
    context = [{"domain": {"name": "TV"}, "entity": {"name": "Show"}}]
    posts = [
        api_post("1", entities=entities, context_annotations=context),
        api_post("2", created_at="yesterday"),
        api_post("3", lang="es"),
    ]
    pages = [
        page(
            1,
            posts,
            [api_user("u1", 5), api_user("u1", 4, "Old"), api_user("u2", 1, None)],
        )
    ]
    data_dir = write_tables(tmp_path, raw_api_pages=pages, label_lexicon=LEXICON)
    queries.api_to_warehouse(spark, data_dir, out_dir=f"{tmp_path}/out")

    tables = stored(spark, tmp_path / "out")
    assert [(post[0], post[-4]) for post in tables.pop("tweets")] == [("1", "positive")]
    quarantine = tables.pop("quarantine")
    assert tables == {
        "users": [("u1", "Ann", "ann", "", 1, 1, 5, 1)],
        "mentions": [("1", "u2", "bo")],
        "hashtags": [("1", "a")],
        "urls": [("1", "a.example")],
        "annotations": [("1", "Person", "0.91")],
        "context_annotations": [("1", "TV", "Show")],
    }
    expected_rejects = [
        ("hashtags", ["missing_tag"]),
        ("tweets", ["bad_time"]),
        ("users", ["missing_name"]),
    ]
    assert [(table, reasons) for table, _, reasons in quarantine] == expected_rejects
    assert json.loads(quarantine[1][1])["raw_created_at"] == "yesterday"


def test_api_and_dataset_loads_share_a_warehouse_and_are_idempotent(
    spark, odd_dir, tmp_path
):
    queries.dataset_to_warehouse(spark, odd_dir, out_dir=str(tmp_path))
    posts = queries.api_to_warehouse(spark, odd_dir, out_dir=str(tmp_path))
    union_sql = (
        f"({duckdb_sql.API_TO_WAREHOUSE}) UNION ALL ({duckdb_sql.DATASET_TO_WAREHOUSE})"
    )
    assert_same_rows(posts, run_sql(odd_dir, union_sql))

    # A new database name simulates a new session's empty catalog. No post should be classified again.
    failing_labeller = Labeller(dict.fromkeys(posts.columns[-4:], FailingClassifier()))
    raw_rows = read_table(spark, odd_dir, "raw_dataset_rows")
    searches = read_searches(spark, odd_dir)
    for load_result in (
        loads.load_api(
            read_table(spark, odd_dir, "raw_api_pages"),
            str(tmp_path),
            failing_labeller,
            database="reopened",
        ),
        loads.load_dataset(
            raw_rows, searches, str(tmp_path), failing_labeller, database="reopened"
        ),
    ):
        assert set(load_result.inserted.values()) == {0}


def test_rerun_completes_a_failed_load(spark, odd_dir, tmp_path):
    failing_labeller = Labeller(
        dict.fromkeys(("sentiment", "emotion", "topic", "entity"), FailingClassifier())
    )
    with pytest.raises(Exception, match="out of order"):
        loads.load_api(
            read_table(spark, odd_dir, "raw_api_pages"),
            f"{tmp_path}/resumed",
            failing_labeller,
        )
    for name in ("resumed", "straight"):
        queries.api_to_warehouse(spark, odd_dir, out_dir=f"{tmp_path}/{name}")
    assert stored(spark, tmp_path / "resumed") == stored(spark, tmp_path / "straight")


def test_incremental_load_cleans_only_new_pages(spark, tmp_path, monkeypatch):
    page_counts, clean_star = [], api.clean_star

    def clean_star_spy(pages, **kwargs):
        page_counts.append(pages.count())
        return clean_star(pages, **kwargs)

    monkeypatch.setattr(api, "clean_star", clean_star_spy)
    data_dir = write_tables(tmp_path, label_lexicon=LEXICON)
    first = [page(5, [api_post("1")]), page(6, [api_post("2")])]
    second = [page(1, [api_post("2"), api_post("3")])]
    for batch in (first, second, None):
        write_tables(data_dir, **({"raw_api_pages": batch} if batch else {}))
        posts = queries.api_to_warehouse(spark, data_dir, out_dir=data_dir)
    assert page_counts == [2, 1, 0]
    assert rows(posts.select("tweet_id")) == [("1",), ("2",), ("3",)]


def test_load_supports_raw_table_partitioned_by_collection(spark, tmp_path):
    flat_dir = write_tables(
        tmp_path / "flat",
        raw_dataset_rows=[make_export_row(1, "a", "1"), make_export_row(2, "b", "2")],
    )
    data_dir = write_tables(tmp_path, label_lexicon=LEXICON)
    raw_rows = read_table(spark, flat_dir, "raw_dataset_rows")
    raw_rows.write.partitionBy("collection_name").parquet(
        f"{data_dir}/raw_dataset_rows.parquet"
    )
    posts = queries.dataset_to_warehouse(spark, data_dir, searches={"A": ["a"]})
    assert rows(posts.select("tweet_id", "search_query")) == [("1", "A")]


def test_cleaning_reports_rows_written_per_run(spark, tmp_path):
    for post_ids, rows_written in ((["1", "2"], 2), (["2", "3"], 1), ([], 0)):
        data_dir = write_tables(
            tmp_path,
            raw_dataset_rows=[
                make_export_row(int(post_id), "a", post_id) for post_id in post_ids
            ],
        )
        report = cleaning.dataset_clean_star(
            spark, data_dir, out_dir=f"{tmp_path}/out", searches={"A": ["a"]}
        )
        assert rows(report.filter("table_name = 'clean_tweets'")) == [
            ("A", "clean_tweets", rows_written)
        ]


def test_pages_and_clean_tables_round_trip_through_json_and_orc(
    spark, odd_dir, tmp_path
):
    queries.load_across_formats(
        spark, odd_dir, out_dir=str(tmp_path), options={"json": {"compression": "gzip"}}
    )
    pages = read_table(spark, odd_dir, "raw_api_pages")
    for source, sink in [("json", "orc"), ("orc", "json")]:
        reloaded_pages = read_table(
            spark, f"{tmp_path}/{source}_to_{sink}", "raw_api_pages", FileFormat(source)
        )
        assert_same_rows(reloaded_pages, pages)
    assert (
        len(
            {path.parent for path in tmp_path.glob("orc_to_json/clean_api/*/*.json.gz")}
        )
        == 7
    )
    report = cleaning.api_clean_star(
        spark, f"{tmp_path}/orc_to_json", source_format="orc", sink_format="orc"
    )
    assert rows(report) == rows(cleaning.api_clean_star(spark, odd_dir))


def test_pages_are_read_once_for_storage_and_parsed_once_for_cleaning(spark, tmp_path):
    pages = [page(number, [api_post(str(number))]) for number in range(200)]
    data_dir = write_tables(tmp_path, raw_api_pages=pages)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    _, stages = run_with_stage_metrics(
        spark,
        lambda: queries.load_across_formats(spark, data_dir, runs=[("json", "orc")]),
    )
    assert (
        2 * len(pages) <= sum(stage.inputRecords() for stage in stages) < 3 * len(pages)
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before


@pytest.mark.parametrize(
    ("name", "on_disk"), [("json", True), ("orc", False), ("parquet", False)]
)
def test_parsed_once_never_caches_in_memory_and_unpersists_on_failure(
    spark, name, on_disk
):
    with pytest.raises(OSError), FileFormat(name).parsed_once(spark.range(3)) as parsed:
        assert (parsed.storageLevel.useDisk, parsed.storageLevel.useMemory) == (
            on_disk,
            False,
        )
        raise OSError("storage is away")
    assert not parsed.storageLevel.useDisk


def test_both_formats_handle_empty_duplicate_and_incremental_pages(spark, tmp_path):
    entities = {"hashtags": [{"tag": "b"}, {"tag": None}, None, {"tag": ""}]}
    posts = [
        api_post("1", None, entities=entities),
        api_post("1", ""),
        api_post(None, "x", entities=entities),
    ]
    edge_case_pages = [
        page(1, posts),
        page(1, posts),
        page(2),
        page(3, []),
        {**page(4), PAYLOAD: None},
    ]
    initial_rows = [("1", None, ["", "b"]), ("1", "", ["", "b"]), (None, "x", [])]
    for batch, expected in (
        ([], []),
        (edge_case_pages, initial_rows),
        ([page(5, [api_post("2")])], [*initial_rows, ("2", "good", [])]),
    ):
        data_dir = write_tables(tmp_path, raw_api_pages=batch)
        result = queries.load_across_formats(spark, data_dir, out_dir=f"{tmp_path}/out")
        expected_with_format = [
            (source, *post) for source in ("json", "orc") for post in expected
        ]
        assert_same_rows(
            result.select("source_format", "tweet_id", "text", "tags"),
            expected_with_format,
        )


def test_load_accepts_source_and_searches_parameters(spark, tmp_path):
    export_rows = [
        make_export_row(1, "a", "1", hashtags="x y"),
        make_export_row(2, "b", "2", user_id="u2", hashtags="z"),
    ]
    data_dir = write_tables(
        tmp_path, raw_dataset_rows=export_rows, label_lexicon=LEXICON
    )
    queries.dataset_to_warehouse(
        spark,
        data_dir,
        out_dir=f"{tmp_path}/out",
        source="archive",
        searches={"A": ["a"]},
    )
    tables = stored(spark, tmp_path / "out")
    assert [post[:4] for post in tables["tweets"]] == [("1", "archive", "A", "u1")]
    assert ([user[0] for user in tables["users"]], tables["hashtags"]) == (
        ["u1"],
        [("1", "x"), ("1", "y")],
    )


@pytest.mark.parametrize(
    ("job", "table", "field"),
    [
        (cleaning.api_clean_star, "raw_api_pages", "includes.users"),
        (cleaning.dataset_clean_star, "raw_dataset_rows", "lang"),
    ],
)
def test_cleaning_fails_before_writing_on_schema_mismatch(
    spark, odd_dir, tmp_path, job, table, field
):
    invalid_df = read_table(spark, odd_dir, table).withColumn(
        PAYLOAD, F.col(PAYLOAD).dropFields(field)
    )
    invalid_df.write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(SchemaMismatchError, match=f"{field} is missing"):
        job(spark, write_tables(tmp_path, search_configs=[]), out_dir=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_single_search_load_includes_only_its_own_authors(spark, tmp_path):
    export_rows = [
        make_export_row(1, "wanted", "1", hashtags="a b"),
        make_export_row(2, "other", "1", hashtags="c a", statuses_count=9),
        make_export_row(3, "other", "2", hashtags="d", user_id="stranger"),
    ]
    searches = [
        {"collection_name": name, "search_query": name} for name in ("wanted", "other")
    ]
    data_dir = write_tables(
        tmp_path, raw_dataset_rows=export_rows, search_configs=searches
    )
    queries.search_star_load(spark, data_dir, out_dir=data_dir, search_query="wanted")
    mart_dir = f"{data_dir}/search_mart"
    assert [
        (user["user_id"], user["tweet_count"])
        for user in read_records(mart_dir, "wh_users")
    ] == [("u1", 9)]
    assert read_records(mart_dir, "wh_hashtags") == [{"tweet_id": "1", "tag": "a"}]


def test_validation_stores_typed_posts_and_raw_rejects_and_reports_reasons(
    spark, tmp_path, caplog
):
    pages = [page(1, [api_post("1"), api_post("2", created_at="soon", lang="und")])]
    data_dir = write_tables(
        tmp_path, raw_api_pages=pages, raw_dataset_rows=[], search_configs=[]
    )
    with caplog.at_level("INFO", "postloom"):
        cleaning.validate_and_quarantine(spark, data_dir, out_dir=f"{tmp_path}/out")
    [accepted], [rejected] = (
        pq.read_table(tmp_path / f"out/outcome={outcome}").to_pylist()
        for outcome in ("accepted", "rejected")
    )
    assert accepted["created_at"] == datetime(2023, 5, 1, 10)
    assert (rejected["raw_created_at"], rejected["language"], rejected["reasons"]) == (
        "soon",
        "und",
        ["bad_time", "bad_language"],
    )
    assert "'missing_count': 0, 'bad_time': 1" in caplog.text


def test_source_integration_is_order_independent(spark, tmp_path):
    sources = {
        "raw_api_pages": [page(1, [api_post("1")])],
        "raw_dataset_rows": [make_export_row(1, "a", "2")],
    }
    searches = [{"collection_name": "a", "search_query": "A"}]
    results = []
    for order in permutations(sources):
        data_dir = write_tables(
            tmp_path / order[0], search_configs=searches, **dict.fromkeys(sources, [])
        )
        for table in order:
            write_tables(data_dir, **{table: sources[table]})
            posts = cleaning.integrate_sources(spark, data_dir, out_dir=data_dir)
        results.append(rows(posts))
    assert results[0] == results[1] and len(results[0]) == 2


@pytest.mark.parametrize(
    "name", ["dataset_clean_star", "keyword_subsets", "sweep_restart_report"]
)
def test_per_search_jobs_return_no_rows_without_searches(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, raw_dataset_rows=[make_export_row(1, "a", "1")], search_configs=[]
    )
    assert get_all_jobs()[name](spark, data_dir).isEmpty()


def test_full_refresh_clears_only_the_target_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        wh_tweets=[
            tweet("1"),
            tweet("2", source="twitter"),
            tweet("2", source="twitter"),
        ],
        raw_dataset_rows=[make_export_row(1, "raw_movie", "3", lang="und")],
        search_configs=[{"collection_name": "raw_movie", "search_query": "movie"}],
    )
    mtimes = []
    for _ in range(2):
        result = queries.search_full_refresh(spark, data_dir, out_dir=f"{tmp_path}/out")
        assert rows(result.select("source", "records")) == [("twitter", 2)]
        mtimes.append(
            {
                path: os.stat(path).st_mtime_ns
                for path in tmp_path.glob("out/unlabelled_tweets/*/*/*.parquet")
            }
        )
    assert mtimes[0] and mtimes[0] == mtimes[1]
    assert rows(spark.read.parquet(f"{tmp_path}/out/quarantine").select("reasons")) == [
        (["bad_language"],)
    ]


def test_full_refresh_of_existing_warehouse_labels_new_posts(spark, tmp_path):
    searches = [{"collection_name": "raw_movie", "search_query": "movie"}]
    initial_dir, refresh_dir = (
        write_tables(
            tmp_path / text,
            raw_dataset_rows=[make_export_row(1, "raw_movie", text, text=text)],
            search_configs=searches,
            label_lexicon=LEXICON,
        )
        for text in ("good", "bad")
    )
    queries.dataset_to_warehouse(spark, initial_dir, out_dir=initial_dir)
    queries.search_full_refresh(spark, refresh_dir, out_dir=initial_dir)
    assert rows(
        read_table(spark, initial_dir, "wh_tweets").select("tweet_id", "sentiment")
    ) == [("bad", "negative")]


@pytest.mark.parametrize(
    ("job", "settled"),
    [(queries.users_upsert, "stored"), (queries.post_counts_upsert, "unchanged")],
)
def test_upsert_is_idempotent(spark, odd_dir, tmp_path, job, settled):
    first_run, second_run = (
        rows(job(spark, odd_dir, out_dir=str(tmp_path))) for _ in range(2)
    )
    assert second_run == [(*row[:-1], settled) for row in first_run]


def test_user_merge_reports_inserted_updated_and_rejected_counts(spark, tmp_path):
    def make_profiles(*users):
        return spark.createDataFrame(
            [
                (user_id, name, "n", "", 1, 1, tweet_count, 1)
                for user_id, name, tweet_count in users
            ],
            USER,
        )

    users = CurrentUsers(spark, str(tmp_path))
    users.seed(make_profiles(("kept", "A", 5), ("newer", "A", 5)))
    report = users.merge(
        {
            "api": make_profiles(
                ("kept", "Z", 5), ("newer", "B", 6), ("new", "C", 1), ("bad", None, 9)
            )
        }
    )
    assert report == {"rows": 3, "inserted": 1, "updated": 1, "rejected": 1}
    assert rows(users.table.read().select("user_id", "name")) == [
        ("kept", "A"),
        ("new", "C"),
        ("newer", "B"),
    ]
    assert rows(users.rejected.read().select("user_id", "reasons")) == [
        ("bad", ["missing_name"])
    ]


def test_rebuild_writes_files_sorted_by_key(spark, odd_dir, tmp_path):
    queries.warehouse_rebuild(spark, odd_dir, out_dir=str(tmp_path), database="rebuilt")
    assert len(spark.catalog.listTables("rebuilt")) == 7
    assert spark.catalog.currentDatabase() == "default"
    for table_dir in tmp_path.iterdir():
        keys = sum(
            sorted(
                pq.read_table(path).column(0).to_pylist()
                for path in table_dir.glob("*.parquet")
            ),
            [],
        )
        assert keys and keys == sorted(keys)


def test_rebuild_shuffles_each_row_once(spark, tmp_path):
    posts = [tweet(str(number % 10), like_count=number) for number in range(2000)]
    data_dir = write_tables(tmp_path, wh_tweets=posts)
    report, stages = run_with_stage_metrics(
        spark, lambda: rows(queries.warehouse_rebuild(spark, data_dir))
    )
    assert ("tweets", "tweet_id", 2000, 2000, 10, "0", "9") in report
    assert (
        len(posts)
        <= sum(stage.shuffleWriteRecords() for stage in stages)
        < 1.1 * len(posts)
    )
    assert sum(stage.shuffleReadRecords() for stage in stages) < 1.1 * len(posts)


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_rebuild_deduplicates_hot_key_rows_before_shuffle(spark, tmp_path, hot_key):
    distinct_posts = [
        tweet(hot_key),
        tweet(hot_key, like_count=1),
        *(tweet(str(number)) for number in range(100)),
    ]
    data_dir = write_tables(
        tmp_path, wh_tweets=distinct_posts + distinct_posts[:1] * 5000
    )
    _, stages = run_with_stage_metrics(
        spark,
        lambda: queries.warehouse_rebuild(spark, data_dir, out_dir=f"{tmp_path}/out"),
    )
    stored_posts = read_table(spark, f"{tmp_path}/out", "wh_tweets")
    assert_same_rows(stored_posts, read_table(spark, data_dir, "wh_tweets").distinct())
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2 * len(
        distinct_posts
    )


def test_rebuild_removes_only_exact_duplicates_and_is_null_safe(spark, tmp_path):
    tags = [
        {"tweet_id": post_id, "tag": tag}
        for post_id in ("1", "", None)
        for tag in ("a", "A", "a ", "1", "", None)
    ]
    for batch, rows_read, rows_inserted in (
        (tags[::2] * 2, 18, 9),
        (tags * 2, 54, 9),
        ([], 54, 0),
    ):
        data_dir = write_tables(tmp_path, wh_tweets=[], wh_hashtags=batch)
        report = rows(
            queries.warehouse_rebuild(spark, data_dir, out_dir=f"{tmp_path}/out")
        )
        assert ("hashtags", "tweet_id", rows_read, rows_inserted, 3, "", "1") in report
        assert ("tweets", "tweet_id", 0, 0, 0, None, None) in report
    assert_same_rows(
        read_table(spark, f"{tmp_path}/out", "wh_hashtags"),
        [tuple(tag.values()) for tag in tags],
    )


class FailingSweep(Sweep):
    def compute(self, search, stage, raw_rows):
        if (search.query, stage) == ("b", "clean"):
            raise OSError("storage is away")
        return super().compute(search, stage, raw_rows)


def test_sweep_isolates_failures_and_skips_completed_stages_on_rerun(spark, tmp_path):
    export_rows = [
        make_export_row(number, name, str(number)) for number, name in enumerate("aabc")
    ]
    raw_rows = read_table(
        spark, write_tables(tmp_path, raw_dataset_rows=export_rows), "raw_dataset_rows"
    )
    a, b, c = searches = [Search(name, (name,)) for name in "abc"]

    failing_sweep = FailingSweep(spark, f"{tmp_path}/sweep", searches)
    failures = failing_sweep.run(
        raw_rows, stop_before=lambda search, stage: (search, stage) == (c, "load")
    )
    assert {search: outcome.error for search, outcome in failures.items()} == {
        b: "storage is away"
    }
    assert rows(failing_sweep.report()) == [
        ("a", 2, 2, 2, 0),
        ("b", 1, 0, 0, 0),
        ("c", 1, 1, 0, 0),
    ]

    sweep = Sweep(spark, f"{tmp_path}/sweep", searches)
    assert sweep.run(raw_rows) == {}
    assert rows(sweep.report()) == [
        ("a", 2, 2, 2, 0),
        ("b", 1, 1, 1, 0),
        ("c", 1, 1, 1, 0),
    ]
    attempts = {
        search: [outcome.stage for outcome in sweep.history(search)]
        for search in searches
    }
    assert attempts[a] == attempts[c] == ["land", "clean", "load"]
    assert attempts[b] == ["land", "clean", "clean", "load"]


def test_sweep_ingests_all_searches_in_one_scan(spark, tmp_path):
    export_rows = [
        make_export_row(number, name, str(number)) for number, name in enumerate("aabc")
    ]
    raw_rows = read_table(
        spark, write_tables(tmp_path, raw_dataset_rows=export_rows), "raw_dataset_rows"
    )
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    searches = [
        Search("a/=%", ("a",)),
        Search("", ("a", "b")),
        Search("c", ("c",)),
        Search("none", ("z",)),
    ]
    sweep = Sweep(spark, f"{tmp_path}/sweep", searches)
    assert (
        sweep.run(
            raw_rows.mapInArrow(count_scanned_rows, raw_rows.schema),
            lambda _, stage: stage == "clean",
        )
        == {}
    )
    assert rows_scanned.value == len(export_rows)
    assert [
        [outcome.rows for outcome in sweep.history(search)] for search in searches
    ] == [[2], [3], [1], [0]]
    assert_same_rows(
        sweep.output(searches[1], "land").read(),
        raw_rows.filter("collection_name <> 'c'"),
    )
    assert sweep.output(searches[3], "land").read().isEmpty()
    assert not list(tmp_path.glob("sweep/landing-*"))


def test_unreadable_collection_does_not_block_other_searches(spark, tmp_path):
    flat_dir = write_tables(
        tmp_path / "flat", raw_dataset_rows=[make_export_row(1, "a", "1")]
    )
    table_dir = tmp_path / "raw_dataset_rows.parquet"
    read_table(spark, flat_dir, "raw_dataset_rows").write.partitionBy(
        "collection_name"
    ).parquet(str(table_dir))
    # Add a partition containing a deliberately corrupt, synthetic Parquet file.
    (table_dir / "collection_name=b").mkdir()
    (table_dir / "collection_name=b/part.parquet").write_text("not a table at all")

    searches = [Search(name, (name,)) for name in "ab"]
    sweep = Sweep(spark, f"{tmp_path}/sweep", searches)
    assert (
        list(sweep.run(read_table(spark, str(tmp_path), "raw_dataset_rows")))
        == searches[1:]
    )
    assert rows(sweep.report()) == [("a", 1, 1, 1, 0), ("b", 0, 0, 0, 0)]
