"""Validate source records against their declared schema and wrap them in envelopes for the raw store."""

from collections.abc import Mapping
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from postloom.cleaning.validation import reasons
from postloom.functions.csv_records import (
    split_csv_cells,
    parse_csv_payload,
    matches_field_types,
    has_all_fields,
)
from postloom.functions.json_records import json_type, with_json_members
from postloom.functions.names import literal
from postloom.functions.times import format_utc_timestamp
from postloom.sources.checked_store import ValidatedStore, is_valid_row
from postloom.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    EXPORT_ROW,
    INT,
    LANDED_AT,
    LONG,
    PAYLOAD,
    PAYLOAD_HASH,
    RAW_ID,
    STRING,
    envelope_schema,
    record,
)

JsonSchema = Mapping[str, Any]

# JSON Schema for the guaranteed fields of the API's post stream. Other fields are not always present.
POST_STREAM_SCHEMA = {
    "type": "object",
    "properties": {
        "id": {"type": ["null", "string"]},
        "text": {"type": ["null", "string"]},
        "edit_history_tweet_ids": {"type": ["null", "array"]},
    },
}


class RecordFormat(Protocol):
    """Interface for parsing and validating one source record format."""

    name: str
    schema: DataType

    def check(self, records: DataFrame) -> DataFrame:
        """Add the payload, its hash and any rejection ``reasons`` to each record."""


class CsvFormat:
    """CSV records with exactly the fields of ``schema``. The hash covers parsed values, so it ignores quoting."""

    name = "csv"

    def __init__(self, schema: StructType = EXPORT_ROW):
        self.schema = schema

    def cells(self) -> Column:
        return split_csv_cells(F.col("body"))

    def check(self, records: DataFrame) -> DataFrame:
        is_complete = has_all_fields("cells", self.schema)
        rejection_rules = {
            "wrong_fields_or_quoting": ~is_complete,
            "wrong_type": is_complete & ~matches_field_types("cells", self.schema),
        }
        return (
            records.withColumn("cells", self.cells())
            .withColumns(
                {
                    PAYLOAD: parse_csv_payload("cells", self.schema),
                    "reasons": reasons(rejection_rules),
                }
            )
            .withColumns(
                {
                    PAYLOAD_HASH: F.sha2(F.to_json(PAYLOAD), 256),
                    "body": F.when(~is_valid_row(), F.col("body")),
                }
            )
        )


class JsonFormat:
    """JSON objects validated recursively against the types in a JSON Schema, without type coercion.

    The payload holds the declared fields, typed by ``schema`` if one is given. The body is kept as well, so
    undeclared fields are not lost.
    """

    name = "json"

    def __init__(
        self,
        json_schema: JsonSchema = POST_STREAM_SCHEMA,
        schema: StructType | None = None,
    ):
        self.json_schema = json_schema
        self.schema = schema or to_spark_type(json_schema)

    def faults(self) -> dict[str, Column]:
        """Return the rejection conditions on the ``members`` column, keyed by reason."""
        rejection_rules = {"not_a_json_object": F.isnull("members")}
        for name, field_schema in self.json_schema["properties"].items():
            matches_sql = _matches_schema_sql(
                f"try_element_at(members, {literal(name)})",
                field_schema,
                self.schema[name].dataType,
            )
            rejection_rules[f"wrong_type_{name}"] = F.expr(
                f"members IS NOT NULL AND NOT {matches_sql}"
            )
        return rejection_rules

    def check(self, records: DataFrame) -> DataFrame:
        payload_fields = (
            F.try_element_at("members", F.lit(field.name))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in self.schema
        )
        return with_json_members(records).withColumns(
            {
                PAYLOAD: F.struct(*payload_fields),
                PAYLOAD_HASH: F.sha2("body", 256),
                "reasons": reasons(self.faults()),
            }
        )


def _matches_schema_sql(
    value: str, json_schema: JsonSchema, data_type: DataType, depth: int = 0
) -> str:
    """Build a SQL predicate testing that a variant matches ``json_schema`` and casts losslessly to ``data_type``.

    Nested fields are checked recursively and may be missing. A missing top-level field is treated as null.
    """
    allowed_types = _get_allowed_types(json_schema)
    lambda_var = f"inner_{depth}"
    if isinstance(data_type, StructType):
        field_checks = " AND ".join(
            _matches_schema_sql(
                f"try_element_at({lambda_var}, {literal(name)})",
                field_schema,
                data_type[name].dataType,
                depth + 1,
            )
            for name, field_schema in json_schema["properties"].items()
        )
        predicate = f"exists(array(try_cast({value} AS map<string,variant>)), {lambda_var} -> {lambda_var} IS NOT NULL AND {field_checks})"
    elif isinstance(data_type, ArrayType):
        item_check = (
            _matches_schema_sql(
                lambda_var, json_schema["items"], data_type.elementType, depth + 1
            )
            if "items" in json_schema
            else "true"
        )
        predicate = f"nvl(forall(try_cast({value} AS array<variant>), {lambda_var} -> {item_check}), false)"
    else:
        cast_check = f"try_cast({value} AS {data_type.simpleString()}) IS NOT NULL"
        predicate = f"{json_type(value)} IN ({', '.join(map(literal, allowed_types))}) AND {cast_check}"
    nullable = "null" in allowed_types
    return f"if({value} IS NULL, {nullable or depth > 0}, if(is_variant_null({value}), {nullable}, {predicate}))"


def _get_allowed_types(json_schema: JsonSchema) -> list[str]:
    type_names = (
        [json_schema["type"]]
        if isinstance(json_schema["type"], str)
        else list(json_schema["type"])
    )
    return [*type_names, "integer"] if "number" in type_names else type_names


def to_spark_type(json_schema: JsonSchema) -> DataType:
    """Convert a JSON Schema to a Spark type. Mixed or unconstrained types fall back to string."""
    match sorted(set(_get_allowed_types(json_schema)) - {"null"}):
        case ["object"] if json_schema.get("properties"):
            return record(
                {
                    name: to_spark_type(field_schema)
                    for name, field_schema in json_schema["properties"].items()
                }
            )
        case ["array"]:
            return ArrayType(
                to_spark_type(json_schema["items"])
                if "items" in json_schema
                else STRING
            )
        case ["boolean"]:
            return BOOLEAN
        case ["integer"]:
            return LONG
        case ["integer", "number"]:
            return DOUBLE
        case _:
            return STRING


def to_json_schema(data_type: DataType) -> JsonSchema:
    """Convert a Spark type to a JSON Schema in which every value is nullable and optional."""
    if isinstance(data_type, StructType):
        return {
            "type": ["null", "object"],
            "properties": {
                field.name: to_json_schema(field.dataType) for field in data_type
            },
        }
    if isinstance(data_type, ArrayType):
        return {
            "type": ["null", "array"],
            "items": to_json_schema(data_type.elementType),
        }
    type_names = {
        STRING: "string",
        BOOLEAN: "boolean",
        INT: "integer",
        LONG: "integer",
        DOUBLE: "number",
    }
    return {"type": ["null", type_names[data_type]]}


def wrap_in_envelopes(records: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Validate the batch or streaming records of one format and add envelope columns, null for rejected records.

    The envelope id is the ingestion time in seconds followed by the record id, in hexadecimal, so ids sort by time.
    """
    validated = record_format.check(
        records.filter(F.col("source_format") == record_format.name)
    )
    now = F.current_timestamp()
    envelope_columns = {
        RAW_ID: F.format_string("%08x%016x", F.unix_seconds(now), "record_id"),
        PAYLOAD: F.col(PAYLOAD),
        PAYLOAD_HASH: F.col(PAYLOAD_HASH),
        LANDED_AT: format_utc_timestamp(now),
    }
    return validated.withColumns(
        {
            name: F.when(is_valid_row(), value)
            for name, value in envelope_columns.items()
        }
    )


def raw_store(
    spark: SparkSession, path: str, record_format: RecordFormat
) -> ValidatedStore:
    """Return the store for :func:`wrap_in_envelopes` output: accepted envelopes and rejected records with raw text."""
    schema = record(
        {"record_id": LONG, "sync_no": INT},
        envelope_schema(record_format.schema),
        body=STRING,
    )
    return ValidatedStore(spark, path, schema)
