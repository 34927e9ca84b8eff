"""Ingest CSV sources with no declared schema: infer column types, save them, and apply them on sync."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from postloom.ingest.csv_files import CsvFiles, non_empty_fields
from postloom.ingest.files import with_record_metadata
from postloom.ingest.landing import wrap_in_envelopes
from postloom.operators.joins import union_all
from postloom.sources.checked_store import (
    ACCEPTED,
    REJECTED,
    VALIDATION_SCHEMA,
    is_valid_row,
    with_outcome,
)
from postloom.sources.schemas import (
    PAYLOAD,
    PAYLOAD_HASH,
    envelope_schema,
    fields,
    record,
)
from postloom.sources.snapshots import SnapshotTable

# Candidate types in order of precedence, each mapped to its regex and Spark type.
TYPES = {
    "boolean": (r"(?i:true|false)", "boolean"),
    "integer": (r"-?\d+", "long"),
    "number": (r"-?\d+(?:\.\d+)?", "double"),
    "string": (None, "string"),
}

_COLUMN_KEYS = ["collection_name", "column_name"]


def _try_cast(text: Column, type_name: str) -> Column:
    """Cast the text to the given type, returning null if it is not a valid value of that type."""
    pattern, spark_type = TYPES[type_name]
    value = text.try_cast(spark_type)
    # Adding zero normalizes -0.0 to 0.0.
    return (
        F.when(
            text.rlike(rf"\A{pattern}\z"),
            value + 0.0 if type_name == "number" else value,
        )
        if pattern
        else text
    )


class _SavedSchemaFormat:
    """CSV records with a ``types`` array aligned to the header. The payload is a variant object of non-empty fields."""

    name = "csv"
    schema = VariantType()

    def check(self, records: DataFrame) -> DataFrame:
        def to_variant(text: Column, type_name: Column) -> Column:
            return F.coalesce(
                *(
                    F.when(type_name == name, _try_cast(text, name).cast("variant"))
                    for name in TYPES
                )
            )

        cells = F.filter(
            F.arrays_zip("header", "values", "types"), lambda cell: cell["values"] != ""
        )
        entries = F.transform(
            cells,
            lambda cell: F.struct(
                cell["header"], to_variant(cell["values"], cell["types"]).alias("value")
            ),
        )
        type_error = F.when(
            F.exists("entries", lambda entry: entry["value"].isNull()), "wrong_type"
        )
        return (
            records.withColumn("entries", F.when(F.isnull("fault"), entries))
            .withColumn("reasons", F.array_compact(F.array("fault", type_error)))
            .withColumn(PAYLOAD, F.to_variant_object(F.map_from_entries("entries")))
            .withColumns(
                {
                    PAYLOAD_HASH: F.sha2(F.to_json(PAYLOAD), 256),
                    "body": F.when(~is_valid_row(), F.col("body")),
                }
            )
        )


class CsvConnection:
    """A directory that stores each collection's schema and the records from the latest sync."""

    def __init__(self, spark: SparkSession, path: str):
        self.schema = SnapshotTable(
            spark,
            f"{path}/schema",
            record(fields("collection_name column_name discovered_type applied_type")),
        )
        records_schema = record(
            envelope_schema(_SavedSchemaFormat.schema),
            fields("collection_name file body"),
            VALIDATION_SCHEMA,
        )
        self.records = SnapshotTable(
            spark, f"{path}/records", records_schema, partition_by=["outcome"]
        )

    def discover(self, files: CsvFiles, overrides: Mapping[str, str]) -> None:
        """Infer and save each column's type: the first that matches all its values, unless overridden by name."""
        if unknown_types := set(overrides.values()) - set(TYPES):
            raise ValueError(
                f"Unknown types {sorted(unknown_types)}; the types are {', '.join(TYPES)}"
            )
        header_columns = files.headers.filter("fault IS NULL").select(
            "collection_name", F.explode("header").alias("column_name")
        )
        non_empty_values = files.records().select(
            "collection_name",
            F.explode(non_empty_fields()).alias("column_name", "value"),
        )
        value_count = F.nullif(F.count("value"), F.lit(0))
        matching_types = (
            F.when(
                F.count(_try_cast(F.col("value"), type_name)) == value_count, type_name
            )
            for type_name in TYPES
        )
        inferred_types = (
            union_all([header_columns, non_empty_values])
            .groupBy(*_COLUMN_KEYS)
            .agg(F.coalesce(*matching_types, F.lit("string")))
        )
        override_types = (
            F.when(F.col("column_name") == name, type_name)
            for name, type_name in overrides.items()
        )
        applied_type = F.coalesce(*override_types, "discovered_type")
        self.schema.replace(
            inferred_types.toDF(*_COLUMN_KEYS, "discovered_type").withColumn(
                "applied_type", applied_type
            )
        )

    def sync(self, files: CsvFiles) -> dict[str, int]:
        """Overwrite the stored records with those in the files, cast to the saved schema, and return the counts.

        Columns missing from the schema are read as strings. Records with a type mismatch are rejected.
        """
        columns = files.headers.select(
            "file", "collection_name", F.posexplode("header").alias("at", "column_name")
        )
        ordered_types = F.array_sort(F.collect_list(F.struct("at", "applied_type")))[
            "applied_type"
        ].alias("types")
        types_by_file = (
            columns.join(self.schema.read(), _COLUMN_KEYS, "left")
            .fillna("string")
            .groupBy("file")
            .agg(ordered_types)
        )
        records = with_record_metadata(
            files.records(files.headers.join(types_by_file, "file")),
            _SavedSchemaFormat(),
        )
        counts = {
            ACCEPTED: F.count_if(is_valid_row()),
            REJECTED: F.count_if(~is_valid_row()),
        }
        return self.records.replace(
            with_outcome(wrap_in_envelopes(records, _SavedSchemaFormat())), **counts
        )

    def profile(self) -> DataFrame:
        """Return the saved schema with each column's non-empty and distinct value counts over accepted records."""
        accepted = self.records.read().filter(F.col("outcome") == ACCEPTED)
        cells = F.explode(F.col(PAYLOAD).cast("map<string,string>")).alias(
            "column_name", "value"
        )
        value_counts = (
            accepted.select("collection_name", cells)
            .groupBy(*_COLUMN_KEYS, "value")
            .count()
        )
        column_stats = value_counts.groupBy(*_COLUMN_KEYS).agg(
            F.sum("count").alias("filled"), F.count("*").alias("distinct_values")
        )
        return self.schema.read().join(column_stats, _COLUMN_KEYS, "left").fillna(0)
