"""Tests for ingesting raw source files. All records are synthetic, and many are deliberately corrupt."""

import json
import random
import re
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postloom.functions.deep_json import DeepDecoder
from postloom.ingest import queries
from postloom.ingest.csv_discovery import CsvConnection
from postloom.ingest.csv_files import CsvFiles
from postloom.plans.queries import FORUM_COLUMNS, new_source_to_warehouse
from postloom.sources.inputs import read_table
from postloom.sources.schemas import API_PAGE, EXPORT_ROW, PAYLOAD, LABEL_TASKS
from tests import brute_force
from tests.odd_tables import MALFORMED_JSON, LEXICON
from tests.support import assert_same_rows, read_records, rows, write_tables


def make_source_files(*contents, source="dataset", file_format="csv"):
    metadata = {"source": source, "file_format": file_format, "collection_name": "c"}
    return [
        {"file_id": file_id, "content": content, **metadata}
        for file_id, content in enumerate(contents)
    ]


def read_csv_tables(data_dir, source=None):
    """Yield (collection, header, records) for each CSV file, dropping unparseable content and wrong-length records."""
    for file in read_records(data_dir, "source_files"):
        if file["file_format"] == "csv" and source in (None, file["source"]):
            header, *records = brute_force.csv_file(file["content"]) or [[]]
            record_dicts = [
                dict(zip(header, values))
                for values in records
                if len(values) == len(header)
            ]
            yield file["collection_name"], header, record_dicts


@pytest.mark.parametrize("block_chars", [1, 7, 1000])
def test_csv_splitting_matches_strict_parser_for_any_block_size(
    spark, tmp_path, block_chars
):
    rng = random.Random(1)
    cells = [
        "a",
        "b",
        "",
        "é🔥",
        '""',
        '"a"',
        '"x\ny"',
        '"\r\n\r\n"',
        '"""\n"","',
        '",\r"',
    ] * 9 + ['"', 'a"', '"a"b']
    delimiters = [",", ",", ",", "\n", "\r", "\r\n", "\n\n"]
    token_choices = [["", "", "\ufeff", "\n\r"], *[cells, delimiters] * 7]
    contents = [
        "".join(map(rng.choice, token_choices))[: rng.randint(0, 70)]
        for _ in range(1500)
    ]
    files_df = read_table(
        spark,
        write_tables(tmp_path, source_files=make_source_files(None, *contents)),
        "source_files",
    )
    expected = []
    for file_id, content in enumerate(contents, 1):
        header, *records = brute_force.csv_file(content) or [[]]
        expected += [
            (str(file_id), header, values)
            for values in records
            if len(values) == len(header)
        ]
    parsed = (
        CsvFiles.from_table(files_df, block_chars).records().filter("fault IS NULL")
    )
    assert_same_rows(parsed.select("file", "header", "values"), expected)


def test_large_csv_file_is_split_across_tasks(spark, tmp_path):
    records = [
        [str(number), "line\r\n" * (number % 5) + '"'] for number in range(20_000)
    ]
    lines = (f'{number},"{text}""\r\n' for number, text in records)
    (tmp_path / "large.csv").write_bytes(
        ("\ufeffstatus_id,text\r\n" + "".join(lines)).encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parsed = CsvFiles.from_folder(session, str(tmp_path), "c").records()
    assert_same_rows(
        parsed.select("header", "values"),
        [(["status_id", "text"], values) for values in records],
    )
    assert (
        max(count for _, count in rows(parsed.groupBy(F.spark_partition_id()).count()))
        < 10_000
    )


def test_csv_sync_ingests_directory_with_mixed_schemas(spark, tmp_path):
    files = {
        "plain": "status_id,text\n1,one\n",
        "turned": 'text,note,status_id\r\n"t\r\nwo",kept,2\r\n',
        "old": "status_id,favorite_count\r3,7\r4,many",
        "broken": 'status_id,text\n5,"cut',
        "twice": "status_id,status_id\n",
        "foreign": "id\n6\n",
    }
    (tmp_path / "files").mkdir()
    for name, content in files.items():
        (tmp_path / "files" / f"{name}.csv").write_bytes(content.encode())
    ingested = queries.csv_files_sync(
        spark, str(tmp_path), files=f"{tmp_path}/files", collection="c"
    )
    assert rows(
        ingested.select(
            f"{PAYLOAD}.status_id",
            f"{PAYLOAD}.text",
            f"{PAYLOAD}.favorite_count",
            "body",
        )
    ) == [
        ("1", "one", None, None),
        ("2", "t\r\nwo", None, '{"note":"kept"}'),
        ("3", None, 7, None),
    ]
    assert {
        record["reasons"][0]: record["body"].strip()
        for record in read_records(str(tmp_path), "rejected_records")
    } == {
        "wrong_type": "4,many",
        "broken_quoting": files["broken"],
        "repeated_column": "status_id,status_id",
        "missing_status_id": "6",
    }


def test_ingested_exports_match_strict_parser(on_all_data):
    def check(spark, data_dir):
        expected = [
            (collection, payload)
            for collection, header, records in read_csv_tables(data_dir, "dataset")
            for record in records * ("status_id" in header)
            if (
                payload := brute_force.build_typed_payload(
                    [record.get(name, "") for name in EXPORT_ROW.names]
                )
            )
        ]
        ingested = queries.csv_files_sync(spark, data_dir, incremental=False)
        assert_same_rows(ingested.select("collection_name", PAYLOAD), expected)

    on_all_data(check)


def test_inferred_types_and_counts_match_reference_implementation(on_all_data):
    parsers = {
        "boolean": lambda text: (
            text.lower() if text.lower() in ("true", "false") else None
        ),
        "integer": lambda text: (
            int(text)
            if re.fullmatch("-?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            else None
        ),
        "number": lambda text: (
            float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
        ),
        "string": str,
    }

    def check(spark, data_dir):
        column_values, expected = defaultdict(list), []
        for collection, header, records in read_csv_tables(data_dir):
            for name in header:
                column_values[collection, name] += [
                    record[name] for record in records if record[name]
                ]
        for (collection, name), values in column_values.items():
            inferred_type = next(
                (
                    dtype
                    for dtype, parse in parsers.items()
                    if values and None not in map(parse, values)
                ),
                "string",
            )
            applied_type = "string" if name == "quoted_verified" else inferred_type
            expected.append(
                (
                    collection,
                    name,
                    inferred_type,
                    applied_type,
                    len(values),
                    len(set(map(parsers[applied_type], values))),
                )
            )
        assert_same_rows(queries.csv_schema_discovery(spark, data_dir), expected)

    on_all_data(check)


def test_subsequent_sync_reuses_saved_schema_and_overrides(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "first",
        source_files=make_source_files("zip,n,N\n007,1,0.0\n7,2,-0.0\n"),
    )
    second_dir = write_tables(
        tmp_path / "later",
        source_files=make_source_files("n,zip,new\n03,008,1\n2.5,9,2\n"),
    )
    out_dir = f"{tmp_path}/connection"
    assert rows(
        queries.csv_schema_discovery(
            spark, first_dir, out_dir=out_dir, overrides={"zip": "string"}
        )
    ) == [
        ("c", "N", "number", "number", 2, 1),
        ("c", "n", "integer", "integer", 2, 2),
        ("c", "zip", "integer", "string", 2, 2),
    ]
    queries.csv_schema_discovery(spark, second_dir, out_dir=out_dir)
    stored = (
        CsvConnection(spark, out_dir)
        .records.read()
        .select(F.to_json(PAYLOAD), "body", "reasons")
    )
    assert_same_rows(
        stored,
        [
            ('{"n":3,"new":"1","zip":"008"}', None, []),
            (None, "2.5,9,2", ["wrong_type"]),
        ],
    )


def test_mapped_source_load_matches_reference_implementation(on_all_data):
    def parse_post(record):
        post = {name: record.get(column, "") for name, column in FORUM_COLUMNS.items()}
        try:
            created_at = datetime.strptime(post["created_at"], "%d/%m/%Y %H:%M:%S")
        except ValueError:
            return None
        likes, replies = (
            brute_force.integer(post[name]) for name in ("like_count", "reply_count")
        )
        is_well_formed = (
            f"{created_at:%d/%m/%Y %H:%M:%S}" == post["created_at"]
            and len(post["language"]) == 2
        )
        row = (
            post["tweet_id"],
            "forum",
            "reviews",
            post["user_id"],
            created_at,
            post["language"],
            post["text"],
        )
        return (
            (*row, 0, replies, likes, 0)
            if is_well_formed and all(row) and None not in (likes, replies)
            else None
        )

    def check(spark, data_dir):
        posts, tags = set(), defaultdict(set)
        for record in (
            record
            for *_, records in read_csv_tables(data_dir, "forum")
            for record in records
        ):
            if post := parse_post(record):
                posts.add(post)
                tags[post[0]].update(
                    filter(None, record.get("keywords", "").split(";"))
                )
        expected = [(*post, sorted(tags[post[0]])) for post in posts]
        assert_same_rows(
            new_source_to_warehouse(spark, data_dir).drop(*LABEL_TASKS), expected
        )

    on_all_data(check)


def test_config_driven_source_load_is_idempotent(spark, tmp_path):
    long_text = "good" + " " * 600 + "bad bad"
    content = f"k,who,at,l,t,x\n1,u,2023.03.12 02:30,en,{long_text},b|a\n2,u,2023-05-01 10:00:00,en,hi,c\n"
    data_dir = write_tables(
        tmp_path,
        source_files=make_source_files(content, source="blog"),
        label_lexicon=LEXICON,
    )
    column_mapping = {
        "tweet_id": "k",
        "user_id": "who",
        "created_at": "at",
        "language": "l",
        "text": "t",
        "tags": "x",
    }
    config = {
        "source": "blog",
        "columns": column_mapping,
        "time_format": "yyyy.MM.dd HH:mm",
        "list_separator": "|",
    }
    for _ in range(2):
        posts = new_source_to_warehouse(
            spark, data_dir, out_dir=f"{tmp_path}/out", **config
        )
        assert rows(posts.select("created_at", "like_count", "sentiment", "tags")) == [
            (datetime(2023, 3, 12, 2, 30), 0, "negative", ["a", "b"])
        ]
    [(record, reasons)] = rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("table_name")
    )
    assert reasons == ["bad_time"] and "2023-05-01 10:00:00" in record


def test_json_sync_ingests_only_pages_matching_schema(on_all_data):
    def check(spark, data_dir):
        files = [
            file
            for file in read_records(data_dir, "source_files")
            if file["file_format"] == "jsonl"
        ]
        lines = [
            line for file in files for line in re.split("\r?\n", file["content"] or "")
        ]
        expected = [
            (line,)
            for line in lines
            if (page := brute_force.parse_json_object(line)) is not None
            and ("data" in page or page.keys() <= {"includes", "meta"})
            and brute_force.matches_spark_type(page, API_PAGE)
        ]
        assert_same_rows(
            queries.json_files_sync(spark, data_dir, incremental=False).select("body"),
            expected,
        )

    on_all_data(check)


def test_json_sync_does_not_coerce_or_drop_values(spark, tmp_path):
    def make_page_json(**post_fields):
        return json.dumps({"data": [{"id": "1", **post_fields}]})

    valid_page = make_page_json(
        conversation_id="7",
        geo={"coordinates": {"coordinates": [1, 2.5]}},
        entities=None,
    )
    invalid_metrics = (
        {"retweet_count": 1.9},
        {"reply_count": True},
        {"like_count": "1.2K"},
        {"like_count": 2**31},
    )
    rejects = {
        make_page_json(public_metrics=metrics): ["wrong_type_data"]
        for metrics in invalid_metrics
    }
    rejects |= {
        make_page_json(entities={"hashtags": {"tag": "a"}}): ["wrong_type_data"],
        make_page_json(id=1): ["wrong_type_data"],
    }
    rejects['{"errors":[{"title":"Too many requests"}]}'] = ["not_a_page"]
    files = make_source_files(
        "\r\n".join([valid_page, "", *rejects]), source="twitter", file_format="jsonl"
    )
    data_dir = write_tables(tmp_path, source_files=files)
    ingested = queries.json_files_sync(spark, data_dir, out_dir=data_dir)
    assert rows(
        ingested.selectExpr(f"{PAYLOAD}.data[0].geo.coordinates.coordinates", "body")
    ) == [([1.0, 2.5], valid_page)]
    assert {
        record["body"]: record["reasons"]
        for record in read_records(data_dir, "rejected_records")
    } == rejects


def test_undeclared_fields_of_any_depth_or_length_are_accepted(spark, tmp_path):
    extra_values = [
        "[" * 1200 + "]" * 1200,
        "[" * 12_000 + "]" * 12_000,
        "9" * 5000,
        "[" * 12_000 + "1,]" + "]" * 11_999,
    ]
    records = [
        {
            "record_id": record_id,
            "sync_no": 1,
            "source_format": "json",
            "body": f'{{"x":{value},"id":"{record_id}"}}',
        }
        for record_id, value in enumerate(extra_values)
    ]
    data_dir = write_tables(tmp_path, source_records=records)
    ingested = queries.json_source_sync(spark, data_dir).filter("landed")
    assert rows(ingested.select("tweet_id")) == [("0",), ("1",), ("2",)]
    assert rows(
        queries.schema_discovery(spark, data_dir)
        .filter("path = 'id'")
        .select("records")
    ) == [(3,)]


def test_iterative_decoding_matches_standard_decoder():
    def try_decode(decode, text):
        try:
            return decode(text)
        except ValueError:
            return "invalid"

    rng, decoder = random.Random(1), DeepDecoder()
    tokens = [*"[[]]{},,: 1", '"a"', '"a":', '{"b":', "null", "-2.5e1", "NaN"]
    for text in [
        *MALFORMED_JSON[1:],
        *("".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(50_000)),
    ]:
        assert try_decode(decoder.decode_without_recursion, text) == try_decode(
            decoder.decode, text
        ), text
