import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from postloom.llm import queries, warc
from tests.llm.corpus import pages, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, read_records, rows


def make_warc_record(record_type: str, block: bytes) -> bytes:
    return (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def local(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


@pytest.mark.parametrize("whole_stream", [False, True], ids=["seekable", "normalised"])
def test_pages_round_trip_with_duplicate_payloads_as_revisits(
    spark, tmp_path, whole_stream
):
    # The fake_boundary payload imitates the end of one record and the start of the next.
    at_threshold = "é" * 50
    fake_boundary = "HTTP/1.1\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 3
    long_text = generate_text(1, 200_000)
    payloads = [
        (9, at_threshold, 4),
        (4, at_threshold, None),
        (4, at_threshold, None),
        (None, at_threshold, 4),
        (7, None, None),
        (8, "", None),
    ]
    payloads += [
        (5, "x" * 99, None),
        (6, "x" * 99, None),
        (-1, fake_boundary, None),
        (2, fake_boundary, -1),
        (3, long_text, None),
    ]
    urls = {9: None, 5: "http://a.org/\r\nWARC-Type: revisit"}
    pages_df = pages(
        spark,
        [
            (page_id, urls.get(page_id, "http://a.org/ü"), html)
            for page_id, html, _ in payloads
        ],
    )
    pages_df = with_conflicting_columns(pages_df, "digest payload")
    archives_df = warc.write_archives(
        pages_df, f"{tmp_path}/a", whole_stream, file_bytes=1500
    )
    if whole_stream:
        archives_df = warc.normalise_archives(archives_df, f"{tmp_path}/b")

    expected = []
    for page_id, html, original_id in payloads:
        data = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                len(data),
                hashlib.sha256(data).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert_same_rows(
        warc.payload_summaries(warc.read_records(warc.read_index(archives_df))),
        expected,
    )


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [make_warc_record("warcinfo", b"")]
    records += [
        make_warc_record("resource", generate_text(seed, 9000).encode())
        for seed in range(4)
    ]
    stream = gzip.compress(b"".join(records))
    # All but the first two are deliberately corrupt or empty.
    sources = {
        "whole": (stream, 5, False),
        "members": (b"".join(map(gzip.compress, records)), 5, False),
        "cut": (stream[: len(stream) * 5 // 8], 3, True),
        "lying": (
            gzip.compress(
                records[0] + b"WARC/1.0\r\nContent-Length: 999999999999\r\n\r\nx"
            ),
            1,
            True,
        ),
        "plain": (b"no gzip", 0, True),
        "empty": (gzip.compress(b""), 0, False),
    }
    for name, (content, *_) in sources.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)

    manifest_df = queries.normalise_archives(
        spark, str(tmp_path), out_dir=f"{tmp_path}/out"
    )
    for entry in manifest_df.collect():
        _, count, is_corrupt = sources.pop(
            local(entry.source).name.removesuffix(".warc.gz")
        )
        assert (entry.n_records, entry.damage is not None) == (count, is_corrupt)
        content = local(entry.archive).read_bytes()
        index = map(
            json.loads, local(f"{entry.archive}.index.jsonl").read_text().splitlines()
        )
        assert [
            zlib.decompress(content[member["offset"] :][: member["length"]], 31)
            for member in index
        ] == records[:count]
    assert not sources
    assert (
        rows(
            warc.read_records(warc.read_index(manifest_df).filter("offset = 0")).select(
                "payload"
            )
        )
        == [(b"",)] * 4
    )


def test_empty_input_produces_no_archives(spark, tmp_path):
    archives_df = warc.normalise_archives(
        warc.write_archives(pages(spark, []), f"{tmp_path}/a"), f"{tmp_path}/b"
    )
    assert (
        rows(warc.payload_summaries(warc.read_records(warc.read_index(archives_df))))
        == []
    )


def test_archive_pages_writes_every_page(spark, sample_dir):
    records_df = warc.read_records(
        warc.read_index(queries.archive_pages(spark, sample_dir))
    )
    expected = [
        (
            page["page_id"],
            page["url"],
            f"sha256:{hashlib.sha256(page['html'].encode()).hexdigest()}",
        )
        for page in read_records(sample_dir, "pages")
    ]
    assert_same_rows(records_df.select("page_id", "url", "payload_digest"), expected)
