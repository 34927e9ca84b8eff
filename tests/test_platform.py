"""End-to-end tests from source files to dashboard results, with each job reading the previous job's output."""

import csv
import json

import pytest

from postloom.dashboard import duckdb_sql
from postloom.dashboard import queries as dashboard
from postloom.dashboard.refresh import get_chart_store
from postloom.ingest import queries as ingest
from postloom.plans import queries as plans
from postloom.sources.schemas import EXPORT_ROW, PAYLOAD, RAW_ID, SchemaMismatchError
from postloom.streaming import queries as streaming
from tests.odd_tables import LEXICON
from tests.support import (
    api_post,
    assert_same_rows,
    make_export_row,
    page,
    read_records,
    rows,
    run_sql,
    write_tables,
)

EDGE_CASE_TEXT = ' bad, "so" ""bad""\r\nreally\n\\ '


def write_export(
    path, payloads, columns=("unused", *reversed(EXPORT_ROW.names)), tail=""
):
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(payloads)
        file.write(tail)
    return str(path)


def payload(status_id, **overrides):
    return make_export_row(0, "", status_id, **overrides)[PAYLOAD]


def test_end_to_end_from_source_files_to_dashboard(spark, tmp_path):
    searches = [{"collection_name": "raw_kel", "search_query": "Kel"}]
    data_dir = write_tables(
        tmp_path / "lake", search_configs=searches, label_lexicon=LEXICON
    )
    # The last records of both files are deliberately corrupt.
    posts = [
        payload("1", text=EDGE_CASE_TEXT, hashtags="a b"),
        payload("2", unused="#no comment"),
        payload("3", favorite_count="1.2K"),
    ]
    export_path = write_export(tmp_path / "export.csv", posts, tail="cut,off\r\n")
    pages_path = tmp_path / "pages.jsonl"
    api_page = page(1, [api_post("4", entities={"hashtags": [{"tag": "a"}]})])[PAYLOAD]
    pages_path.write_text(json.dumps(api_page) + '\n{"data":')

    for _ in range(2):
        raw_rows = ingest.csv_files_sync(
            spark, data_dir, files=export_path, collection="raw_kel"
        )
        ingest.json_files_sync(spark, data_dir, files=str(pages_path))
    assert rows(raw_rows.select(f"{PAYLOAD}.text", "run_no")) == [
        (EDGE_CASE_TEXT, 1),
        ("good", 1),
    ]
    rejected = {
        record["reasons"][0]: record["body"]
        for record in read_records(data_dir, "rejected_records")
    }
    assert "1.2K" in rejected.pop("wrong_type")
    assert rejected == {
        "wrong_fields_or_quoting": "cut,off",
        "not_a_json_object": '{"data":',
    }

    plans.raw_to_dashboard(spark, data_dir, out_dir=data_dir)
    assert_same_rows(
        dashboard.sentiment_overview(spark, data_dir), [(3, 2, 0, 1, 1 / 3)]
    )
    assert rows(dashboard.word_clouds(spark, data_dir).select("term", "posts")) == [
        ("a", 2),
        ("b", 1),
    ]
    counts_by_search = dashboard.sql_virtual_dataset(
        spark, data_dir, sql="SELECT search_query, count(*) FROM tweets GROUP BY 1"
    )
    assert rows(counts_by_search) == [("Kel", 2), ("movie", 1)]
    daily_windows = (
        streaming.stream_label_windows(spark, data_dir)
        .filter("grain = 'day'")
        .select("search_query", "sentiment")
    )
    assert rows(daily_windows) == [
        ("Kel", "negative"),
        ("Kel", "positive"),
        ("movie", "positive"),
    ]


def test_pipeline_charts_match_warehouse_contents(spark, odd_dir, tmp_path):
    charts = plans.raw_to_dashboard(spark, odd_dir, out_dir=str(tmp_path))
    assert_same_rows(charts, run_sql(str(tmp_path), duckdb_sql.DASHBOARD_REFRESH))


def test_export_mentions_and_links_are_counted_individually(spark, tmp_path):
    list_fields = {
        "mentions_user_id": "u2  u3",
        "mentions_screen_name": "bo cy ",
        "urls_url": "a.example b.example",
    }
    data_dir = write_tables(
        tmp_path,
        search_configs=[{"collection_name": "c", "search_query": "Kel"}],
        raw_dataset_rows=[
            make_export_row(
                1, "c", "1", text="good" + " " * 600 + "bad bad", **list_fields
            )
        ],
        raw_api_pages=[],
        label_lexicon=LEXICON,
    )
    plans.raw_to_dashboard(spark, data_dir, out_dir=data_dir)
    points = (
        get_chart_store(spark, f"{data_dir}/dashboard")
        .read()
        .filter("chart IN ('interactions', 'links', 'sentiment')")
    )
    assert rows(points.select("chart", "category", "name")) == [
        ("interactions", "u1", "u2"),
        ("interactions", "u1", "u3"),
        ("links", "a.example", None),
        ("links", "b.example", None),
        ("sentiment", "negative", None),
    ]


def test_full_sync_appends_all_rows_with_new_ids(spark, tmp_path):
    export_path = write_export(tmp_path / "export.csv", [payload("1"), payload("1")])
    for _ in range(2):
        raw_rows = ingest.csv_files_sync(
            spark, str(tmp_path), files=export_path, collection="c", incremental=False
        )
    assert [
        run_no for _, run_no in rows(raw_rows.select(RAW_ID, "run_no").distinct())
    ] == [1, 1, 2, 2]


def test_export_with_missing_column_raises_schema_mismatch(spark, tmp_path):
    export_path = write_export(tmp_path / "export.csv", [], EXPORT_ROW.names[1:])
    with pytest.raises(SchemaMismatchError, match="status_id is missing"):
        ingest.csv_files_sync(spark, str(tmp_path), files=export_path, collection="c")


def test_load_fails_when_rejection_rate_exceeds_threshold(spark, tmp_path):
    pages = [page(1, [api_post("1"), api_post("2", created_at="01/05/2023")])]
    data_dir = write_tables(tmp_path, raw_api_pages=pages, label_lexicon=LEXICON)
    with pytest.raises(ValueError, match="50.0% of the posts"):
        plans.api_to_warehouse(
            spark, data_dir, out_dir=data_dir, max_rejected_share=0.1
        )
    assert rows(dashboard.records_overview(spark, data_dir)) == [(0, 0, None, None)]
    assert (
        plans.api_to_warehouse(
            spark, data_dir, out_dir=data_dir, max_rejected_share=0.5
        ).count()
        == 1
    )
