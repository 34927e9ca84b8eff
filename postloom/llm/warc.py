"""Write pages to WARC files, make monolithic archives seekable, and read records by offset.

An archive stored as one gzip stream is not splittable, so a single task must read it sequentially.
:func:`normalise_archives` decompresses it once and rewrites each record as a separate gzip member, with a sidecar
offset index. This allows random access to records and lets multiple tasks read a file in parallel.

Each task attempt uses unique file names. Only files listed in the folder's ``manifest`` table are valid output.
Spark commits the manifest once all tasks have succeeded.
"""

import io
import json
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from postloom.llm import files
from postloom.llm.warc_records import (
    INDEX_SUFFIX,
    CorruptArchiveError,
    Record,
    inflate_records,
    write_members,
    write_whole_stream,
)
from postloom.operators.bounded import broadcast_if_small
from postloom.operators.joins import skew_join
from postloom.operators.lineage import materialize
from postloom.operators.partitions import repartition_evenly, default_partition_count
from postloom.sources.folders import Folder
from postloom.sources.schemas import LONG, STRING, fields, record

MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
SPLIT_BYTES = 4 << 20
BATCH_BYTES = 4 << 20
COMPRESSION_LEVEL = 4

MANIFEST_SCHEMA = record(archive=STRING, n_records=LONG, source=STRING, damage=STRING)
INDEX_SCHEMA = record(
    fields("archive"), fields("offset length", LONG), fields("record_type url")
)
RECORD_SCHEMA = record(
    INDEX_SCHEMA,
    fields("record_id refers_to payload_digest date"),
    page_id=LONG,
    payload=BinaryType(),
)

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _chunk_by_size(rows: Iterable[dict], chunk_bytes: int) -> Iterator[Iterator[dict]]:
    """Group consecutive rows into chunks with about ``chunk_bytes`` of ``payload`` each."""
    total_bytes = 0

    def assign_chunk(row: dict) -> int:
        nonlocal total_bytes
        chunk_idx, total_bytes = (
            total_bytes // chunk_bytes,
            total_bytes + len(row["payload"]) + 512,
        )
        return chunk_idx

    return (chunk for _, chunk in groupby(rows, assign_chunk))


def _to_record_batch(rows: Iterable[dict], schema: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(list(rows), to_arrow_schema(schema))


def _create_folder(spark: SparkSession, folder: str) -> str:
    target = Folder(spark, folder)
    target.create()
    return target.uri


def _commit(manifest_df: DataFrame, folder: str) -> DataFrame:
    manifest_df.write.parquet(f"{folder}/manifest")
    return read_manifest(manifest_df.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``archive`` in a folder, with its ``n_records``.

    Normalised archives also list their ``source`` file and any corruption found in it (``damage``).
    """
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``archive`` files in a folder or matching a glob pattern. Use for archives without a manifest."""
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(pattern)
    )
    return files_df.select(F.col("path").alias("archive"))


def _build_page_record(page: dict, date: str) -> Record:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{page['digest']}').urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        warc_headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        warc_headers["WARC-Refers-To"] = make_record_id(page["original"])
    http_header = _HTTP_HEADER.format(len(page["payload"])).encode()
    return Record.of(
        warc_headers, http_header if is_revisit else http_header + page["payload"]
    )


def write_archives(
    pages_df: DataFrame,
    folder: str,
    whole_stream: bool = False,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
    compression_level: int = COMPRESSION_LEVEL,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new folder and return its manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    ``response`` and the rest as ``revisit`` records that refer to it. Duplicates of that row are also responses,
    and null ids sort last. Null HTML becomes an empty payload, and a null URL or id is omitted from the header.
    Extra columns are ignored. Files are seekable and indexed unless ``whole_stream`` is set.
    """
    folder_uri = _create_folder(pages_df.sparkSession, folder)
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_file = write_whole_stream if whole_stream else write_members

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_by_size(_iter_rows(batches), file_bytes):
            archive = f"{folder_uri}/pages-{uuid.uuid4().hex}.warc.gz"
            num_records = write_file(
                archive,
                (_build_page_record(page, date) for page in chunk),
                compression_level,
            )
            yield _to_record_batch(
                [{"archive": archive, "n_records": num_records}], MANIFEST_SCHEMA
            )

    payloads_df = pages_df.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    hashed_df = payloads_df.withColumn("digest", F.sha2("payload", 256))
    originals_df = (
        hashed_df.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined_df = skew_join(
        hashed_df, broadcast_if_small(materialize(originals_df)), ["digest"], "left"
    )
    return _commit(joined_df.mapInArrow(write_partition, MANIFEST_SCHEMA), folder)


def normalise_archives(
    archives_df: DataFrame, folder: str, compression_level: int = COMPRESSION_LEVEL
) -> DataFrame:
    """Rewrite each distinct, non-null ``archive`` as a seekable, indexed file in a new folder and return the manifest.

    Record order and contents are preserved. If a file is corrupt, the records before the corruption are kept and
    the error is recorded in the manifest. An empty file produces an empty archive.
    """
    folder_uri = _create_folder(archives_df.sparkSession, folder)

    def read_until_corrupt(entry: dict) -> Iterator[Record]:
        with files.open_seekable(entry["source"]) as source:
            try:
                yield from inflate_records(source)
            except CorruptArchiveError as error:
                entry["damage"] = str(error)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            entry = {
                "archive": f"{folder_uri}/records-{uuid.uuid4().hex}.warc.gz",
                "source": row["archive"],
            }
            entry["n_records"] = write_members(
                entry["archive"], read_until_corrupt(entry), compression_level
            )
            yield _to_record_batch([entry], MANIFEST_SCHEMA)

    return _commit(
        repartition_evenly(
            archives_df.select("archive").dropna().distinct()
        ).mapInArrow(normalise_partition, MANIFEST_SCHEMA),
        folder,
    )


def read_index(archives_df: DataFrame) -> DataFrame:
    """Read the sidecar indexes of seekable archives as ``archive``, ``offset``, ``length``, ``record_type``, ``url``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            with io.BufferedReader(
                files.open_seekable(row["archive"] + INDEX_SUFFIX), BATCH_BYTES
            ) as index_file:
                for lines in batched(index_file, 10_000):
                    yield _to_record_batch(
                        (row | json.loads(line) for line in lines), INDEX_SCHEMA
                    )

    return repartition_evenly(archives_df.select("archive")).mapInArrow(
        read_partition, INDEX_SCHEMA
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch the records for any subset of :func:`read_index` rows, partitioning the reads by file split.

    Adds the header fields ``record_id``, ``refers_to``, ``payload_digest``, ``date`` and ``page_id`` (null if
    missing), and the ``payload``, which is empty for revisit records.
    """

    def fetch_records(entries: Iterable[dict]) -> Iterator[dict]:
        for archive, archive_entries in groupby(
            entries, lambda entry: entry["archive"]
        ):
            with io.BufferedReader(files.open_seekable(archive), 1 << 20) as file:
                for entry in archive_entries:
                    file.seek(entry["offset"])
                    yield entry | _described(
                        Record.from_member(file.read(entry["length"]))
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(chunk, RECORD_SCHEMA)
            for chunk in _chunk_by_size(fetch_records(_iter_rows(batches)), BATCH_BYTES)
        )

    split_idx = F.floor(F.col("offset") / SPLIT_BYTES)
    partitioned_df = index_df.select(*INDEX_SCHEMA.names).repartition(
        default_partition_count(index_df.sparkSession), "archive", split_idx
    )
    return partitioned_df.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _described(warc_record: Record) -> dict:
    warc_headers = warc_record.fields()
    page_id = warc_headers.get("warc-page-id", "")
    return {
        "record_id": warc_headers.get("warc-record-id"),
        "refers_to": warc_headers.get("warc-refers-to"),
        "payload_digest": warc_headers.get("warc-payload-digest"),
        "date": warc_headers.get("warc-date"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "payload": warc_record.payload(),
    }


def payload_summaries(records_df: DataFrame) -> DataFrame:
    """Summarise the payload of each response and revisit record.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Size and SHA-256
    are computed from the stored payload. A revisit uses the payload of its original response, whose page id is
    ``refers_to``. Size, digest and ``refers_to`` are null if that response is not in ``records_df``.
    """
    size = F.octet_length("payload").cast("long")
    digest = F.sha2("payload", 256)
    summary = F.struct(
        "page_id", size.alias("payload_bytes"), digest.alias("payload_digest")
    ).alias("stored")
    filtered_df = records_df.where(F.col("record_type").isin("response", "revisit"))
    summaries_df = materialize(
        filtered_df.select("page_id", "record_type", "record_id", "refers_to", summary)
    )
    responses_df = summaries_df.where("record_type = 'response'")
    revisits_df = summaries_df.where("record_type = 'revisit'")
    originals_df = responses_df.select(
        F.col("record_id").alias("refers_to"), "stored"
    ).distinct()
    resolved_df = responses_df.unionByName(
        skew_join(revisits_df.drop("stored"), originals_df, ["refers_to"], "left")
    )
    refers_to = F.when(
        F.col("record_type") == "revisit", F.col("stored.page_id")
    ).alias("refers_to")
    return resolved_df.select(
        "page_id",
        "stored.payload_bytes",
        "stored.payload_digest",
        "record_type",
        refers_to,
    )
