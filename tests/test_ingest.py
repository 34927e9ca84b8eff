import csv
import random
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest

from postloom.ingest import queries
from postloom.ingest.csv_destination import CsvDestination
from postloom.ingest.landing import CsvFormat, JsonFormat, wrap_in_envelopes, raw_store
from postloom.ingest.raw_table import RawTable, SyncReport
from postloom.sources.inputs import read_table
from postloom.sources.schemas import (
    API_PAGE,
    LANDED_AT,
    PAYLOAD,
    PAYLOAD_HASH,
    RAW_ID,
    fields,
    record,
)
from tests import brute_force
from tests.support import (
    api_post,
    assert_same_rows,
    make_export_row,
    page,
    read_records,
    rows,
    write_tables,
)


def read_source_records(data_dir, source_format):
    return [
        row
        for row in read_records(data_dir, "source_records")
        if row["source_format"] == source_format
    ]


def make_json_records(*bodies):
    return [
        {"record_id": i, "sync_no": 1, "source_format": "json", "body": body}
        for i, body in enumerate(bodies)
    ]


def test_csv_sync_matches_strict_parser(spark, data_dir):
    result = queries.csv_source_sync(spark, data_dir)
    payloads = {
        row["record_id"]: brute_force.parse_csv_payload(row["body"])
        for row in read_source_records(data_dir, "csv")
    }
    expected = [
        (record_id, bool(payload), *map((payload or {}).get, result.columns[2:-1]))
        for record_id, payload in payloads.items()
    ]
    assert_same_rows(result.drop("data_hash"), expected)

    hash_pairs = {
        (repr(payloads[record_id]), digest)
        for record_id, digest in rows(result.select("record_id", "data_hash"))
    }
    assert (
        len(hash_pairs)
        == len(dict(hash_pairs))
        == len({digest for _, digest in hash_pairs})
    )
    assert all(
        (payload == "None") == (digest is None) for payload, digest in hash_pairs
    )


def test_csv_parsing_preserves_special_characters_and_rejects_malformed_records(
    spark, tmp_path
):
    # Randomly generated records, many of them deliberately malformed.
    rng = random.Random(1)
    fragments = [*'a #\\\t\r\n\x00\uffff""",,,,', '""', '","', "end"]
    bodies = sorted(
        {"".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(20_000)}
    )
    records = [row | {"source_format": "csv"} for row in make_json_records(*bodies)]
    source_df = read_table(
        spark, write_tables(tmp_path, source_records=records), "source_records"
    )
    payloads = dict(
        rows(
            wrap_in_envelopes(source_df, CsvFormat(record(fields("a b c")))).select(
                "record_id", PAYLOAD
            )
        )
    )
    for record_id, body in enumerate(bodies):
        values = [value or None for value in brute_force.parse_csv_fields(body) or ()]
        assert payloads[record_id] == (
            dict(zip("abc", values)) if len(values) == 3 else None
        ), repr(body)


def test_json_sync_matches_strict_parser(spark, data_dir):
    result = queries.json_source_sync(spark, data_dir)
    bodies = {
        row["record_id"]: row["body"] for row in read_source_records(data_dir, "json")
    }
    expected = []
    for record_id, body in bodies.items():
        post = brute_force.parse_json_post(body) or {}
        edits = post.get("edit_history_tweet_ids")
        expected.append(
            (
                record_id,
                bool(post),
                post.get("id"),
                post.get("text"),
                None if edits is None else len(edits),
            )
        )
    assert_same_rows(result.drop("data_hash"), expected)

    hash_pairs = {
        (bodies[record_id], digest)
        for record_id, digest in rows(
            result.filter("landed").select("record_id", "data_hash")
        )
    }
    assert (
        len(hash_pairs)
        == len(dict(hash_pairs))
        == len({digest for _, digest in hash_pairs if digest})
    )
    assert result.filter("NOT landed AND data_hash IS NOT NULL").isEmpty()


def test_sync_stores_envelopes_and_rejected_record_bodies(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        source_records=make_json_records('{"id":"1","more":2}', '{"id":1}', "[]"),
    )
    queries.json_source_sync(spark, data_dir, out_dir=f"{tmp_path}/out")
    store = raw_store(spark, f"{tmp_path}/out", JsonFormat())

    [accepted_row] = store.accepted().collect()
    assert (
        re.fullmatch("[0-9a-f]{24}", accepted_row[RAW_ID])
        and accepted_row[PAYLOAD_HASH]
    )
    assert abs(
        datetime.now(UTC) - datetime.fromisoformat(accepted_row[LANDED_AT])
    ) < timedelta(minutes=10)
    assert (accepted_row[PAYLOAD].id, accepted_row.body) == ("1", '{"id":"1","more":2}')
    rejected_df = store.rejected().select("body", "reasons")
    assert_same_rows(
        rejected_df, [("[]", ["not_a_json_object"]), ('{"id":1}', ["wrong_type_id"])]
    )


def test_custom_json_schema_enforces_payload_types(spark, tmp_path):
    place_schema = {
        "type": "object",
        "properties": {"box": {"type": "array", "items": {"type": "number"}}},
    }
    json_schema = {
        "type": "object",
        "properties": {"count": {"type": "integer"}, "place": place_schema},
    }
    bodies = [
        '{"count":2,"place":{"box":[1,2.5]}}',
        '{"count":2.5,"place":{}}',
        '{"count":2}',
    ]
    source_df = read_table(
        spark,
        write_tables(tmp_path, source_records=make_json_records(*bodies)),
        "source_records",
    )
    assert rows(
        wrap_in_envelopes(source_df, JsonFormat(json_schema)).select(
            "record_id", PAYLOAD, "reasons"
        )
    ) == [
        (0, {"count": 2, "place": {"box": [1.0, 2.5]}}, []),
        (1, None, ["wrong_type_count"]),
        (2, None, ["wrong_type_place"]),
    ]


def test_incremental_sync_deduplicates_payloads_per_collection(spark, tmp_path):
    same_hash = {PAYLOAD_HASH: "same"}
    raw_rows = [
        make_export_row(1, "a", "p") | same_hash,
        make_export_row(2, "a", "p") | same_hash,
        make_export_row(3, "b", "p") | same_hash,
    ]
    incoming_df = read_table(
        spark, write_tables(tmp_path, raw_dataset_rows=raw_rows), "raw_dataset_rows"
    )
    store = RawTable(spark, f"{tmp_path}/store", "raw_dataset_rows")

    assert store.sync(
        incoming_df.filter(incoming_df[RAW_ID].endswith("2")), 1
    ) == SyncReport(1, appended=1, skipped=0)
    assert store.sync(incoming_df, 2) == SyncReport(2, appended=1, skipped=2)
    assert store.sync(incoming_df, 3) == SyncReport(3, appended=0, skipped=3)
    assert rows(store.read().select(RAW_ID, "run_no")) == [
        (raw_rows[1][RAW_ID], 1),
        (raw_rows[2][RAW_ID], 2),
    ]


def test_csv_destination_round_trips_payloads(spark, data_dir, tmp_path):
    pages_df = read_table(spark, data_dir, "raw_api_pages")
    destination = CsvDestination(spark, str(tmp_path), API_PAGE)
    destination.write(pages_df)
    assert_same_rows(destination.read(), pages_df.select(RAW_ID, LANDED_AT, PAYLOAD))


def test_csv_destination_appends_and_overwrites(spark, tmp_path):
    pages_df = read_table(
        spark,
        write_tables(tmp_path, raw_api_pages=[page(1, [api_post("1")])]),
        "raw_api_pages",
    )
    destination = CsvDestination(spark, f"{tmp_path}/out", API_PAGE)
    for mode, expected_count in [("append", 1), ("append", 2), ("overwrite", 1)]:
        assert destination.write(pages_df, mode) == 1
        assert destination.read().count() == expected_count
    with next(tmp_path.glob("out/*/*.csv")).open(newline="") as file:
        assert next(csv.reader(file)) == [RAW_ID, LANDED_AT, PAYLOAD]
    with pytest.raises(ValueError, match="Unknown mode"):
        destination.write(pages_df, "ignore")


def read_json_paths_by_record(data_dir):
    documents = (
        (row["sync_no"], brute_force.parse_json_object(row["body"]))
        for row in read_source_records(data_dir, "json")
    )
    return [
        (sync_no, brute_force.collect_json_paths(document))
        for sync_no, document in documents
        if document is not None
    ]


def test_schema_discovery_lists_every_path(spark, data_dir):
    syncs_by_path = defaultdict(list)
    for sync_no, typed_paths in read_json_paths_by_record(data_dir):
        for typed_path in typed_paths:
            syncs_by_path[typed_path].append(sync_no)
    expected = [
        (*typed_path, len(syncs), min(syncs), max(syncs))
        for typed_path, syncs in syncs_by_path.items()
    ]
    assert_same_rows(queries.schema_discovery(spark, data_dir), expected)


def test_schema_drift_compares_consecutive_syncs(spark, data_dir):
    schemas_by_sync = {}
    for sync_no, typed_paths in read_json_paths_by_record(data_dir):
        types_by_path = schemas_by_sync.setdefault(sync_no, defaultdict(set))
        for path, json_type in typed_paths:
            types_by_path[path] |= {json_type} - {"null"}
    expected = []
    for prev_sync_no, sync_no in pairwise(sorted(schemas_by_sync)):
        for path in {*schemas_by_sync[prev_sync_no], *schemas_by_sync[sync_no]}:
            old_types = sorted(schemas_by_sync[prev_sync_no][path])
            new_types = sorted(schemas_by_sync[sync_no][path])
            change = (
                "added" if not old_types else "removed" if not new_types else "retyped"
            )
            is_breaking = (
                path in ("id", "text", "edit_history_tweet_ids") and change != "added"
            )
            expected += [(sync_no, path, change, old_types, new_types, is_breaking)] * (
                old_types != new_types
            )
    assert_same_rows(queries.schema_drift(spark, data_dir), expected)


def test_keyword_subset_is_readable_as_single_partition(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        search_configs=[
            {"collection_name": name, "search_query": name} for name in ("a.c", "b")
        ],
        raw_dataset_rows=[
            make_export_row(1, "x", "1", text="abc"),
            make_export_row(2, "x", "2", text="a.cb"),
        ],
    )
    queries.keyword_subsets(spark, data_dir, out_dir=f"{tmp_path}/out")
    subset_df = spark.read.parquet(f"{tmp_path}/out/*/search_query=a.c")
    assert rows(subset_df.select(f"{PAYLOAD}.status_id", f"{PAYLOAD}.screen_name")) == [
        ("2", "ann")
    ]
