"""Split CSV files into records, parallelizing each file across any number of tasks.

A line break inside quotes does not end a record, so a reader cannot simply start in the middle of a file. Files
are therefore split into *blocks* of whole lines. The first pass computes each block's quote parity and how many
records end in it. Cumulative sums of these give each block's initial quote state and first record index. The
second pass splits blocks into records, shuffling only the records that span block boundaries.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postloom.functions.csv_records import unescape_cells, split_csv_cells
from postloom.operators.bounded import broadcast_if_small
from postloom.operators.joins import skew_join, union_all
from postloom.operators.lineage import materialize
from postloom.operators.partitions import repartition_evenly
from postloom.sources.inputs import read_source_files

BLOCK_CHARS = 1 << 16
BLOCK_LINES = 256

_FILE_KEYS = ["file", "collection_name"]
_QUOTED = r'"[^"]*+(?:"|\z)'
_FRAGMENT = rf'((?:[^"\r\n]++|{_QUOTED})*+)(?:[\r\n]|\z)'
_STRAY_QUOTE = r'[^,\r\n"]"|"[^,\r\n"]'


def _scan_block(text: Column) -> Column:
    """Count record terminators and detect misplaced quotes, assuming the text starts outside quotes."""
    masked_text = F.regexp_replace(text, _QUOTED, '"')
    return F.struct(
        F.regexp_count(masked_text, F.lit(r"[\r\n]")).alias("ends"),
        masked_text.rlike(_STRAY_QUOTE).alias("stray"),
    )


class CsvFiles:
    """CSV files that each start with their own header. Lines may end in LF, CRLF or CR; empty lines are skipped."""

    def __init__(self, blocks: DataFrame):
        self._blocks = materialize(blocks)

    @classmethod
    def from_table(cls, files: DataFrame, block_chars: int = BLOCK_CHARS) -> "CsvFiles":
        """Read files from rows of ``file_id``, ``collection_name`` and the full ``content``."""
        content = F.regexp_replace("content", r"\A\x{FEFF}", "")
        blocks = F.regexp_extract_all(
            content, F.lit(rf"(?s).{{1,{block_chars}}}+[^\r\n]*+[\r\n]?"), 0
        )
        file_id = F.col("file_id").cast("string").alias("file")
        return cls(
            repartition_evenly(
                files.select(
                    file_id,
                    "collection_name",
                    F.posexplode(blocks).alias("block", "text"),
                )
            )
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str, collection: str) -> "CsvFiles":
        """Read a file, directory or glob pattern. Spark splits large files at line feeds."""
        lines = spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS number",
            "concat(value, '\\n') AS line",
        )
        blocks = lines.groupBy(
            "file", F.expr(f"struct(split, number DIV {BLOCK_LINES} AS part) AS block")
        )
        text = F.expr(
            "array_join(array_sort(collect_list(struct(number, line))).line, '') AS text"
        )
        return cls(blocks.agg(text).withColumn("collection_name", F.lit(collection)))

    @classmethod
    def of_source(
        cls,
        spark: SparkSession,
        data_dir: str,
        source: str | None,
        path: str | None,
        collection: str | None,
    ) -> "CsvFiles":
        """Read ``path`` as one ``collection`` if given, otherwise the files of ``source`` (all sources if None)."""
        if path is None:
            return cls.from_table(read_source_files(spark, data_dir, "csv", source))
        if collection is None:
            raise ValueError("Name the collection that the files belong to")
        return cls.from_folder(spark, path, collection)

    @cached_property
    def _placed(self) -> DataFrame:
        """Blocks with their quote state (``in_quotes`` and ``odd``, 0 or 1), ``first_record`` and file metadata."""
        text = F.col("text")
        file_window = Window.partitionBy("file")
        preceding_window = file_window.orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        scan_result = F.col("notes")[F.col("in_quotes")]
        block_metadata = (
            self._blocks.select(
                "file",
                "block",
                (F.regexp_count(text, F.lit('"')) % 2).alias("odd"),
                F.array(
                    _scan_block(text), _scan_block(F.concat(F.lit('"'), text))
                ).alias("notes"),
                (F.nullif(F.regexp_instr(text, F.lit(r"[^\r\n]")), F.lit(0)) - 1).alias(
                    "empty_lines"
                ),
            )
            .withColumn(
                "in_quotes",
                (F.zeroifnull(F.sum("odd").over(preceding_window)) % 2).cast("int"),
            )
            .withColumn(
                "first_record",
                F.zeroifnull(F.sum(scan_result["ends"]).over(preceding_window)),
            )
            .withColumn(
                "header_record",
                F.min(F.col("first_record") + F.col("empty_lines")).over(file_window),
            )
            .withColumn(
                "broken",
                F.bool_or(scan_result["stray"]).over(file_window)
                | (F.sum("odd").over(file_window) % 2 == 1),
            )
            .drop("notes", "empty_lines")
        )
        return self._blocks.join(
            broadcast_if_small(materialize(block_metadata)), ["file", "block"]
        )

    @staticmethod
    def _cut(annotated_blocks: DataFrame) -> DataFrame:
        """Split blocks into records with ``body`` and ``is_header``, skipping files with malformed quoting."""

        def split_fragments(blocks: DataFrame) -> DataFrame:
            prefixed_text = F.concat(F.repeat(F.lit('"'), F.col("in_quotes")), "text")
            fragments = blocks.select(
                "*",
                F.posexplode(
                    F.regexp_extract_all(prefixed_text, F.lit(_FRAGMENT))
                ).alias("at", "body"),
            )
            return fragments.filter("NOT broken AND body <> ''").selectExpr(
                *_FILE_KEYS,
                "block",
                "first_record + at AS record",
                "record = header_record AS is_header",
                "at = 0 AND in_quotes = 1 AS continues",
                "if(continues, substring(body, 2), body) AS part",
                """continues OR regexp_count(body, '"') % 2 = 1 AS straddles""",
            )

        complete_records = (
            split_fragments(annotated_blocks)
            .filter("NOT straddles")
            .withColumnRenamed("part", "body")
        )
        reassembled_records = (
            split_fragments(annotated_blocks.filter("in_quotes = 1 OR odd = 1"))
            .filter("straddles")
            .groupBy(*_FILE_KEYS, "record", "is_header")
            .agg(
                F.expr(
                    "array_join(array_sort(collect_list(struct(block, part))).part, '') AS body"
                )
            )
        )
        return union_all(
            records.select(*_FILE_KEYS, "is_header", "body")
            for records in (complete_records, reassembled_records)
        )

    @cached_property
    def headers(self) -> DataFrame:
        """The ``header`` of each file with valid quoting, with ``fault`` set if it has duplicate column names."""
        header_records = self._cut(
            self._placed.filter("first_record <= header_record")
        ).filter("is_header")
        parsed_headers = header_records.select(
            *_FILE_KEYS, split_csv_cells(F.col("body")).alias("cells")
        ).withColumn("header", unescape_cells("cells"))
        has_duplicates = F.size(F.array_distinct("header")) < F.size("header")
        return materialize(
            parsed_headers.select(
                *_FILE_KEYS,
                "header",
                F.when(has_duplicates, "repeated_column").alias("fault"),
            )
        )

    def records(self, headers: DataFrame | None = None) -> DataFrame:
        """Return each record's ``body``, ``values`` and ``fault``, if any, joined to its file's row in ``headers``.

        A header error applies to every record in the file. Malformed quoting makes record boundaries ambiguous,
        so such a file is returned as raw blocks, each flagged with an error.
        """
        file_headers = broadcast_if_small(
            (self.headers if headers is None else headers).drop("collection_name"),
            10_000,
        )
        records_with_headers = skew_join(
            self._cut(self._placed), file_headers, ["file"]
        ).filter("NOT is_header OR fault IS NOT NULL")
        field_count_error = F.when(
            F.size("values") != F.size("header"), "wrong_fields_or_quoting"
        )
        records = (
            records_with_headers.withColumn("cells", split_csv_cells(F.col("body")))
            .withColumn("values", unescape_cells("cells"))
            .withColumn("fault", F.coalesce("fault", field_count_error))
            .drop("is_header", "cells")
        )
        malformed_blocks = self._placed.filter("broken").selectExpr(
            *_FILE_KEYS, "text AS body", "'broken_quoting' AS fault"
        )
        return union_all([records, malformed_blocks])


def non_empty_fields() -> Column:
    """Return a record's non-empty fields as a map from column name to value, or null if it has a parse error."""
    fields = F.map_filter(
        F.map_from_arrays("header", "values"), lambda _, value: value != ""
    )
    return F.when(F.isnull("fault"), fields)
