"""Infer the schema of a JSON source from all its records and detect schema drift between syncs."""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.deep_json import DeepDecoder

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
_COUNTS_SCHEMA = pa.schema(
    {
        "sync_no": pa.int32(),
        "path": pa.string(),
        "json_type": pa.string(),
        "records": pa.int64(),
    }
)


def _extract_typed_paths(document: dict) -> set[tuple[str | None, str]]:
    """Return every (path, JSON type) pair in a document. The root has the path ``None``."""
    typed_paths = {(None, "object")}
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        typed_paths.add((path, _TYPE_NAMES.get(type(value), "number")))
        if isinstance(value, dict):
            stack.extend((f"{path}.{key}", child) for key, child in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", child) for child in value)
    return typed_paths


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = DeepDecoder()
    for batch in batches:
        counts = Counter()
        for sync_no, body in zip(
            batch["sync_no"].to_pylist(), batch["body"].to_pylist(), strict=True
        ):
            try:
                document = decoder.decode(body)
            except ValueError:
                continue
            if isinstance(document, dict):
                counts.update(
                    (sync_no, *typed_path)
                    for typed_path in _extract_typed_paths(document)
                )
        rows = [
            # An escaped key may contain an unpaired surrogate, which cannot be encoded as UTF-8.
            dict(
                sync_no=sync_no,
                path=path and path.encode(errors="replace"),
                json_type=json_type,
                records=record_count,
            )
            for (sync_no, path, json_type), record_count in counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _COUNTS_SCHEMA)


def count_fields(records: DataFrame) -> DataFrame:
    """Count the valid JSON objects containing each ``path`` and ``json_type``, per ``sync_no``.

    No built-in function traverses arbitrarily nested JSON, so an Arrow UDF walks each document once and emits
    partial counts per batch. The row with a null path holds the sync's total number of valid objects.
    """
    bodies = records.filter("source_format = 'json' AND body IS NOT NULL").select(
        "sync_no", "body"
    )
    partial_counts = bodies.mapInArrow(
        _count_paths, "sync_no int, path string, json_type string, records long"
    )
    return partial_counts.groupBy("sync_no", "path", "json_type").agg(
        F.sum("records").alias("records")
    )


def infer_schema(field_counts: DataFrame) -> DataFrame:
    """Return each path and type with its record count and the first and last sync it appeared in."""
    return (
        field_counts.filter("path IS NOT NULL")
        .groupBy("path", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("sync_no").alias("first_sync"),
            F.max("sync_no").alias("last_sync"),
        )
    )


def detect_schema_changes(
    field_counts: DataFrame, declared_paths: Sequence[str]
) -> DataFrame:
    """Return paths whose types changed since the previous sync. Removing or retyping a declared path is breaking."""
    syncs = field_counts.filter("path IS NULL").select(
        "sync_no",
        F.lag("sync_no")
        .over(Window.orderBy("sync_no"))
        .isNotNull()
        .alias("has_earlier"),
        F.lead("sync_no").over(Window.orderBy("sync_no")).alias("next_sync"),
    )
    observed_types = field_counts.filter(
        "path IS NOT NULL AND json_type <> 'null'"
    ).join(syncs, "sync_no")
    # A sync's types are the new side of its own comparison and the old side of the next one.
    comparison_rows = observed_types.selectExpr(
        "path",
        "json_type",
        "stack(2, if(has_earlier, sync_no, NULL), 'new', next_sync, 'old') AS (sync_no, side)",
    )
    old_types, new_types = (
        F.sort_array(
            F.collect_set(F.when(F.col("side") == side, F.col("json_type")))
        ).alias(f"{side}_types")
        for side in ("old", "new")
    )
    comparison = (
        comparison_rows.filter("sync_no IS NOT NULL")
        .groupBy("sync_no", "path")
        .agg(old_types, new_types)
    )
    change = (
        F.when(F.size("old_types") == 0, "added")
        .when(F.size("new_types") == 0, "removed")
        .otherwise("retyped")
    )
    return comparison.filter("old_types <> new_types").select(
        "sync_no",
        "path",
        change.alias("change"),
        "old_types",
        "new_types",
        (F.col("path").isin(*declared_paths) & (change != "added")).alias("breaking"),
    )
