import os
import re
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postloom.cleaning import api, queries
from postloom.dashboard.queries import filtered_dashboard
from postloom.operators.lineage import materialize, materialize_result
from postloom.sources.database import Database, TableSpec
from postloom.sources.folders import resolve_output_folder, get_shared_root
from postloom.sources.inputs import read_table
from postloom.sources.schemas import LONG, STRING, SchemaMismatchError, record
from postloom.sources.snapshots import (
    KEEP_VERSIONS,
    MergeTable,
    SnapshotTable,
    UpsertTable,
)
from tests.support import executed_plan, rows

SCHEMA = record(key=STRING, part=STRING, value=LONG)


@pytest.mark.parametrize(
    "declaration",
    [{"key": "other"}, {"order_by": ["value", "other"]}, {"partition_by": ["other"]}],
)
def test_table_spec_rejects_columns_not_in_schema(declaration):
    with pytest.raises(ValueError, match="does not declare other"):
        TableSpec("items", SCHEMA, **declaration)


def test_insert_resolves_columns_by_name_and_sorts_by_key(spark, tmp_path):
    database = Database(
        spark,
        f"{tmp_path}/it's here",
        [TableSpec("items", SCHEMA, partition_by=["part"])],
    )
    data = [(i, f"p{i % 2}", "unused", str(i * 7 % 10)) for i in range(10)]
    input_df = spark.createDataFrame(data, ["value", "part", "extra", "key"]).coalesce(
        1
    )
    assert database.insert("items", input_df) == 10
    assert rows(database.table("items")) == rows(input_df.select(*SCHEMA.names))
    file_keys = [
        pq.read_table(path)["key"].to_pylist()
        for path in sorted(tmp_path.glob("it's here/items/*/*.parquet"))
    ]
    assert file_keys == [list("02468"), list("13579")]
    with pytest.raises(SchemaMismatchError, match="value is string"):
        database.insert("items", input_df.withColumn("value", F.lit("many")))


def test_database_rejects_existing_name_with_different_location(spark, tmp_path):
    Database(spark, f"{tmp_path}/one 100%", name="taken")
    Database(spark, f"file://{tmp_path}/one 100%/", name="taken")
    with pytest.raises(ValueError, match="already exists"):
        Database(spark, f"{tmp_path}/two", name="taken")


def test_failed_replace_preserves_current_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), record(id=LONG))
    assert not table.exists() and table.read().isEmpty()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(5).withColumn(
                "id", F.when(F.col("id") < 3, 1).otherwise(F.raise_error("halfway"))
            )
        )
    assert rows(table.read()) == [(0,), (1,)]
    table.replace(table.read().withColumn("id", F.col("id") + 10))
    assert rows(table.read()) == [(10,), (11,)]


def test_upsert_keeps_latest_row_and_compacts_storage(spark, tmp_path):
    table = UpsertTable(SnapshotTable(spark, str(tmp_path), SCHEMA), ["key"], ["value"])
    for value in (3, 1, 7, 7, 2, 5):
        table.upsert(
            spark.createDataFrame([("k", f"v{value}", value)], SCHEMA).coalesce(1)
        )
    assert rows(table.read()) == [("k", "v7", 7)]
    assert table.storage.read().count() <= 2


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(KEEP_VERSIONS, "2")
    for num_replacements in (1, 3):
        table = SnapshotTable(session, str(tmp_path), record(id=LONG))
        for num_rows in range(num_replacements):
            table.replace(session.range(num_rows))
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == ["1", "3", "4"]
    assert table.read().count() == 2


def test_materialize_result_deletes_intermediate_tables(spark):
    def exists_on_disk(df):
        return os.path.exists(urlparse(df.inputFiles()[0]).path)

    def compute():
        intermediate_dfs.append(materialize(source_df.filter("id > 0")))
        return intermediate_dfs[0]

    source_df = materialize(spark.range(3))
    intermediate_dfs = []
    assert rows(materialize_result(spark, compute)) == [(1,), (2,)]
    assert exists_on_disk(source_df) and not exists_on_disk(intermediate_dfs[0])


def test_output_folder_defaults_to_shared_root(spark):
    assert resolve_output_folder(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_root_is_required_outside_local_mode():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert os.path.isdir(get_shared_root(make_stub_session("local[2]")))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_stub_session("yarn"))


def test_scans_use_nested_schema_pruning_and_predicate_pushdown(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    [schema] = re.findall(
        "ReadSchema: (.*)",
        executed_plan(api.hashtags(read_table(session, odd_dir, "raw_api_pages"))),
    )
    assert "tag:string" in schema and "text" not in schema and "mentions" not in schema

    users_plan = executed_plan(queries.dataset_latest_users(session, odd_dir))
    assert "In(collection_name" in users_plan and "text:string" not in users_plan
    assert "GreaterThanOrEqual(created_at" in executed_plan(
        filtered_dashboard(session, odd_dir)
    )


def test_writes_ignore_orphaned_task_files(spark, tmp_path):
    single_row_df = spark.createDataFrame([("k", "p", 1)], SCHEMA)
    database = Database(spark, str(tmp_path), [TableSpec("items", SCHEMA)])
    snapshot_table = SnapshotTable(spark, f"{tmp_path}/versions", SCHEMA)
    for _ in range(2):
        database.insert("items", single_row_df)
        snapshot_table.append(single_row_df)
        assert database.table("items").count() == snapshot_table.read().count()
        for table_dir in ("items", "versions/v00000001"):
            orphaned_task_dir = (
                tmp_path / table_dir / "_temporary/0/task_1_0001_m_000000"
            )
            orphaned_task_dir.mkdir(parents=True)
            pq.write_table(
                single_row_df.toArrow(), orphaned_task_dir / "part-left-behind.parquet"
            )
    assert database.table("items").count() == 2


def test_merge_rewrites_base_only_after_overlay_exceeds_threshold(spark, tmp_path):
    def make_batch(start, end, label):
        return spark.range(start, end, 1, 1).selectExpr(
            "id", f"md5(id || '{label}') AS value", "'new' AS state"
        )

    def count_base_versions():
        return len(list(tmp_path.glob("v*")))

    initial_df = make_batch(0, 5000, "first")
    table = MergeTable(spark, str(tmp_path), initial_df.schema, "id", {"state": "old"})
    table.seed(initial_df)
    expected = {key: value for key, value, _ in rows(initial_df)}
    for start, end, num_versions in [
        (4998, 5002, 1),
        (5001, 5003, 1),
        (0, 0, 1),
        (0, 2000, 1),
        (1, 3, 2),
        (2, 4, 2),
    ]:
        changes_df = make_batch(start, end, f"from {start}")
        assert table.merge(changes_df) == {"rows": end - start}
        expected |= {key: value for key, value, _ in rows(changes_df)}
        expected_rows = [
            (key, value, "new" if start <= key < end else "old")
            for key, value in expected.items()
        ]
        assert (rows(table.read()), count_base_versions()) == (
            rows(expected_rows),
            num_versions,
        )
