"""Ingest source files in their native formats: CSV exports and API pages stored as JSON Lines."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.csv_records import encode_cells
from postloom.ingest.csv_files import CsvFiles, non_empty_fields
from postloom.ingest.landing import (
    CsvFormat,
    JsonFormat,
    RecordFormat,
    wrap_in_envelopes,
    to_json_schema,
)
from postloom.ingest.raw_table import RawTable, SyncReport
from postloom.operators.lineage import materialize_with_metrics
from postloom.operators.partitions import repartition_evenly
from postloom.sources.checked_store import is_valid_row
from postloom.sources.folders import isolated_staging_options
from postloom.sources.inputs import table_path
from postloom.sources.schemas import (
    API_PAGE,
    NAMED_FIELDS,
    PAYLOAD,
    PAYLOAD_HASH,
    SchemaMismatchError,
    envelope_schema,
)


def _parse_error_reasons() -> Column:
    return F.array_compact(F.array("fault"))


class ExportFileFormat(CsvFormat):
    """CSV records matched to the declared schema by header name. Columns may be reordered or undeclared.

    Missing declared columns are null; only the first, the id, is required. The values of undeclared
    columns are preserved in ``body`` as a JSON object.
    """

    def read(self, files: CsvFiles) -> DataFrame:
        declared_columns = F.lit(self.schema.names)
        id_column = self.schema.names[0]
        has_id = F.array_contains("header", id_column)
        if files.headers.agg(F.bool_or(has_id)).first()[0] is False:
            raise SchemaMismatchError(f"{id_column} is missing from every file")
        header_metadata = {
            "places": F.transform(
                declared_columns,
                lambda name: F.array_position("header", name).cast("int") - 1,
            ),
            "undeclared": F.array_except("header", declared_columns),
            "fault": F.coalesce("fault", F.when(~has_id, f"missing_{id_column}")),
        }
        return files.records(files.headers.withColumns(header_metadata))

    def cells(self) -> Column:
        return F.when(
            F.isnull("fault"),
            encode_cells(F.transform("places", lambda index: F.get("values", index))),
        )

    def check(self, records: DataFrame) -> DataFrame:
        undeclared_fields = F.map_filter(
            non_empty_fields(), lambda name, _: F.array_contains("undeclared", name)
        )
        body = F.coalesce(
            "body", F.when(F.size("undeclared") > 0, F.to_json(undeclared_fields))
        )
        reasons = F.when(F.isnull("fault"), F.col("reasons")).otherwise(
            _parse_error_reasons()
        )
        return super().check(records).withColumns({"body": body, "reasons": reasons})


class NamedFieldsFormat:
    """CSV records with arbitrary columns. The payload maps each non-empty column's name to its string value."""

    name = "csv"
    schema = NAMED_FIELDS

    def check(self, records: DataFrame) -> DataFrame:
        canonical_json = F.to_json(F.array_sort(F.map_entries(PAYLOAD)))
        validated = records.withColumns(
            {PAYLOAD: non_empty_fields(), "reasons": _parse_error_reasons()}
        )
        return validated.withColumns(
            {
                PAYLOAD_HASH: F.sha2(canonical_json, 256),
                "body": F.when(~is_valid_row(), F.col("body")),
            }
        )


class ApiPageFormat(JsonFormat):
    """JSON lines that each hold one page of search results. Other objects, such as error responses, are rejected."""

    def __init__(self) -> None:
        super().__init__(to_json_schema(API_PAGE), API_PAGE)

    def faults(self) -> dict[str, Column]:
        keys = F.map_keys("members")
        has_other_keys = F.size(F.array_except(keys, F.lit(["includes", "meta"]))) > 0
        return super().faults() | {
            "not_a_page": has_other_keys & ~F.array_contains(keys, "data")
        }


def split_into_lines(files: DataFrame) -> DataFrame:
    """Split rows of ``file_id`` and ``content`` into one ``file`` and ``body`` row per line, evenly repartitioned."""
    return repartition_evenly(
        files.selectExpr(
            "string(file_id) AS file", r"explode(split(content, '\r?\n')) AS body"
        )
    )


def with_record_metadata(records: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Add the ``record_id`` and ``source_format`` columns required by :func:`wrap_in_envelopes`."""
    # Envelope ids have second precision. Milliseconds in the high bits keep same-second syncs distinct and ordered.
    record_id = F.expr(
        "shiftleft(unix_millis(current_timestamp()) % 1000, 54) | monotonically_increasing_id()"
    )
    return records.withColumns(
        {"record_id": record_id, "source_format": F.lit(record_format.name)}
    )


def land_records(
    records: DataFrame, record_format: RecordFormat, table: RawTable, incremental: bool
) -> SyncReport:
    """Sync file records into a raw table. Invalid records are appended to ``rejected_records`` with their raw text."""
    source_columns = [
        name for name in ("file", "collection_name") if name in records.columns
    ]
    envelopes = wrap_in_envelopes(
        with_record_metadata(records, record_format), record_format
    )
    validated, counts = materialize_with_metrics(
        envelopes.select(
            *envelope_schema(record_format.schema).names,
            *source_columns,
            "body",
            "reasons",
        ),
        rejected=F.count_if(~is_valid_row()),
    )
    run_no = table.next_run_no()
    if counts["rejected"]:
        rejected = validated.filter(~is_valid_row()).select(
            F.lit(run_no).alias("run_no"), "file", "body", "reasons"
        )
        rejected.write.options(**isolated_staging_options()).mode("append").parquet(
            table_path(table.data_dir, "rejected_records")
        )
    return replace(
        table.sync(validated.filter(is_valid_row()), run_no, incremental),
        rejected=counts["rejected"],
    )
