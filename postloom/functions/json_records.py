"""Strict parsing of a single JSON document stored as a string."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postloom.functions.deep_json import DeepDecoder, prune_to_depth

# No schema declares fields nested this deeply.
MAX_SCHEMA_DEPTH = 100


def _parse_members(body: Column) -> Column:
    """Return a map of the document's members, or null unless Spark parses it as one strictly valid JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the document is
    wrapped in an array with its hash as the second element. A document cannot feasibly contain its own hash, so
    the second element matches only when the document is exactly one value.
    """

    def parse_with_checksum(checksum: Column) -> Column:
        def extract_members(elements: Column) -> Column:
            is_single_value = F.try_variant_get(elements, "$[1]", "string") == checksum
            return F.when(
                is_single_value,
                F.try_variant_get(elements, "$[0]", "map<string,variant>"),
            )

        parsed_array = F.try_parse_json(
            F.concat(F.lit("["), body, F.lit(',"'), checksum, F.lit('"]'))
        )
        return F.transform(F.array(parsed_array), extract_members)[0]

    return F.transform(F.array(F.sha2(body, 256)), parse_with_checksum)[0]


def _rewrite_for_parser_limits(bodies: pa.Array) -> pa.Array:
    decoder = DeepDecoder()

    def rewrite_body(body: str | None) -> str | None:
        try:
            return body and json.dumps(
                prune_to_depth(decoder.decode(body), MAX_SCHEMA_DEPTH)
            )
        except ValueError:
            return None

    return pa.array(map(rewrite_body, bodies.to_pylist()), pa.string())


def with_json_members(records: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``members`` map of variants, or null unless it is one strictly valid JSON object.

    Spark's parser also rejects valid documents with very deep nesting or very long numbers. Only rejected
    documents fall back to the Python decoder, which rewrites them to fit within those limits.
    """
    rejected_body = F.when(F.isnull("members"), F.col("body"))
    return (
        records.withColumn("members", _parse_members(F.col("body")))
        .withColumn(
            "reread", F.arrow_udf(_rewrite_for_parser_limits, "string")(rejected_body)
        )
        .withColumn("members", F.coalesce("members", _parse_members(F.col("reread"))))
        .drop("reread")
    )


def json_type(value: str) -> str:
    """Build SQL that returns a variant's JSON Schema type name. Missing values map to ``null``."""
    return f"""CASE nvl(substring_index(schema_of_variant({value}), '<', 1), 'VOID')
        WHEN 'VOID' THEN 'null' WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'integer'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"""
