"""Strict parsing of a single CSV record stored as a string.

``from_csv`` is too permissive for ingestion: it silently repairs stray and unclosed quotes, treats records starting
with ``#`` as comments, and drops some control characters. Records are split with a regular expression instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from postloom.functions.names import quoted

_QUOTED = r'(?<=")(?:[^"]++|"")*+(?=")'
_BARE = r'(?<!")[^",\r\n]*+(?!")'
# Match consecutive comma-terminated cells. At the first malformed cell, consume the rest with an empty capture.
_CELL = rf'\G(?:"?({_QUOTED}|{_BARE})"?,|(?s:.+))'
_END_MARKER = "end"


def split_csv_cells(body: Column) -> Column:
    """Split a record into cells without outer quotes, followed by an end marker only if its quoting is valid."""
    return F.regexp_extract_all(
        F.concat(body, F.lit(f",{_END_MARKER},")), F.lit(_CELL), 1
    )


def unescape_cells(cells: str) -> Column:
    """Drop the end marker and unescape quotes in the :func:`split_csv_cells` output of a correctly quoted record."""
    return F.expr(
        f"""transform(slice({cells}, 1, size({cells}) - 1), cell -> replace(cell, '""', '"'))"""
    )


def encode_cells(values: Column) -> Column:
    """Encode strings in the :func:`split_csv_cells` output format. Nulls become empty cells."""
    escaped = F.transform(
        values,
        lambda value: F.replace(F.coalesce(value, F.lit("")), F.lit('"'), F.lit('""')),
    )
    return F.array_append(escaped, _END_MARKER)


def has_all_fields(cells: str, schema: StructType) -> Column:
    """Check that a :func:`split_csv_cells` column holds a correctly quoted record with one cell per schema field."""
    return F.expr(
        f"array_size({cells}) <=> {len(schema) + 1} AND get({cells}, {len(schema)}) <=> '{_END_MARKER}'"
    )


def matches_field_types(cells: str, schema: StructType) -> Column:
    """Check that every cell is either empty or valid for its field's data type."""
    conditions = [
        f"({cell} = '' OR {_cast_cell_sql(cell, field.dataType)} IS NOT NULL)"
        for cell, field in _zip_cells_with_fields(cells, schema)
        if field.dataType != StringType()
    ]
    return F.expr(" AND ".join(conditions) or "true")


def parse_csv_payload(cells: str, schema: StructType) -> Column:
    """Cast the cells to a struct matching the schema. Empty cells become null, whether quoted or not."""
    values = (
        f"{_cast_cell_sql(cell, field.dataType)} AS {quoted(field.name)}"
        for cell, field in _zip_cells_with_fields(cells, schema)
    )
    return F.expr(f"struct({', '.join(values)})")


def _zip_cells_with_fields(
    cells: str, schema: StructType
) -> list[tuple[str, StructField]]:
    return [(f"get({cells}, {index})", field) for index, field in enumerate(schema)]


def _cast_cell_sql(cell: str, data_type: DataType) -> str:
    """Build SQL to strictly cast a cell. A plain cast would also accept padded numbers, and "yes" or "1" as true."""
    if isinstance(data_type, IntegralType):
        value_sql = rf"if({cell} RLIKE r'\A[+-]?\d+\z', {cell}, NULL)"
    elif isinstance(data_type, BooleanType):
        value_sql = rf"if({cell} RLIKE r'\A(?i:true|false)\z', {cell}, NULL)"
    else:
        value_sql = f"""if({cell} = '', NULL, replace({cell}, '""', '"'))"""
    return f"try_cast({value_sql} AS {data_type.simpleString()})"
