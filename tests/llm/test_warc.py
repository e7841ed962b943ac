from __future__ import annotations

import gzip
import hashlib
import json
import random
import zlib

import pytest

from tests.comparing import assert_matches_sql_spec, assert_same_rows
from trailhouse.llm import archives, queries, warc
from trailhouse.sources.frames import create_local_df

PAGES_SCHEMA = "page_id long, url string, html string"


def record(warc_type: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {warc_type}\r\nX-Note: folded\r\n line\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


# Synthetic records, including an empty block, a nested record, and random bytes larger than a read buffer.
RECORDS = [
    record("warcinfo", b""),
    record("resource", record("response", b"inner")),
    record("resource", random.Random(0).randbytes(2_500_000)),
    record("metadata", b"\r\n\r\n"),
]


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    source = tmp_path / "in put"
    target = tmp_path / "out put"
    stream = b"".join(RECORDS)
    source.mkdir()
    (source / "whole.warc.gz").write_bytes(gzip.compress(stream, 1))
    (source / "cut anywhere.warc.gz").write_bytes(
        gzip.compress(stream[:33]) + gzip.compress(stream[33:], 1)
    )
    (source / "empty.warc.gz").write_bytes(gzip.compress(b""))

    assert warc.normalise_archives(spark, str(source), str(target)) == 2 * len(RECORDS)
    for name in ("whole.warc.gz", "cut anywhere.warc.gz"):
        data = (target / name).read_bytes()
        index = map(json.loads, (target / f"{name}.idx").read_text().splitlines())
        assert [
            gzip.decompress(data[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == RECORDS
        assert gzip.decompress(data) == stream

    metadata_df = warc.read_records(
        warc.read_index(spark, str(target)).filter("record_type = 'metadata'"),
        str(target),
    )
    assert_same_rows(
        metadata_df.select(metadata_df.headers["x-note"], "block"),
        [("folded line", b"\r\n\r\n")] * 2,
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source), str(target))


# Intentionally corrupt archives.
@pytest.mark.parametrize(
    "stream",
    [RECORDS[1][:-20], RECORDS[1][:20], b"HTTP/1.1 200\r\n", b"WARC/1.0\r\n\r\n"],
)
def test_corrupt_archive_raises_and_leaves_no_output(tmp_path, stream):
    (tmp_path / "in.gz").write_bytes(gzip.compress(stream))
    with pytest.raises(ValueError):
        archives.normalise_file(
            f"file:{tmp_path}/in.gz", f"file:{tmp_path}/out.warc.gz", level=1
        )
    assert [file.name for file in tmp_path.iterdir()] == ["in.gz"]


def test_salvage_recovers_only_complete_records_at_any_truncation_point(tmp_path):
    records = [
        record("resource", random.Random(seed).randbytes(40)) for seed in range(3)
    ]
    compressed = gzip.compress(b"".join(records))
    for size in range(2, len(compressed)):
        (tmp_path / "in.gz").write_bytes(compressed[:size])
        readable_bytes = len(zlib.decompressobj(wbits=31).decompress(compressed[:size]))
        num_complete = (readable_bytes + len(archives.RECORD_END)) // len(records[0])
        assert (
            archives.normalise_file(
                f"file:{tmp_path}/in.gz", f"file:{tmp_path}/{size}.gz", 1, salvage=True
            )
            == num_complete
        )
        assert gzip.decompress((tmp_path / f"{size}.gz").read_bytes()) == b"".join(
            records[:num_complete]
        )


def test_resume_skips_completed_archives_and_lists_truncated_files(spark, tmp_path):
    source = tmp_path / "in"
    target = tmp_path / "out"
    compressed = gzip.compress(b"".join(RECORDS), 1)
    source.mkdir()
    (source / "first.warc.gz").write_bytes(compressed)
    warc.normalise_archives(spark, str(source), str(target))
    assert warc.list_truncated_files(spark, str(target)).isEmpty()

    original_mtime = (target / "first.warc.gz").stat().st_mtime_ns
    (source / "second.warc.gz").write_bytes(compressed[: len(compressed) // 2])
    assert (
        warc.normalise_archives(
            spark, str(source), str(target), resume=True, salvage=True
        )
        == 2
    )
    assert (target / "first.warc.gz").stat().st_mtime_ns == original_mtime
    assert_same_rows(
        warc.list_truncated_files(spark, str(target)), [("second.warc.gz", 2)]
    )
    assert (
        warc.read_records(warc.read_index(spark, str(target)), str(target)).count()
        == len(RECORDS) + 2
    )


def test_generated_pages_match_sql_spec(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql_spec(
        queries.archive_round_trip(spark, data_dir), "archive_round_trip", data_dir
    )


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    large_html = "é" * 50
    small_html = "y" * 99
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\r\n" * 9 + "\0"
    rows = [
        *(
            (page_id, f"http://a.test/{page_id}", large_html)
            for page_id in (5, 3, 3, 9, None)
        ),
        *(
            (10, None, small_html),
            (11, "http://a.test/\r\nWARC-Type: revisit", small_html),
        ),
        *(
            (12, "", None),
            (13, "", ""),
            (14, "x", warc_like_html),
            (15, "x", "z" * 3_000_000),
        ),
    ]
    warc.write_pages(
        create_local_df(spark, rows, PAGES_SCHEMA),
        f"{tmp_path}/whole",
        records_per_file=2,
    )
    warc.normalise_archives(spark, f"{tmp_path}/whole", f"{tmp_path}/seekable")

    payloads = [
        (page_id, (html or "").encode(), page_id in (5, 9, None))
        for page_id, _, html in rows
    ]
    assert_same_rows(
        warc.read_pages(spark, f"{tmp_path}/seekable").select("page_id", "payload"),
        [
            (page_id, None if is_duplicate else data)
            for page_id, data, is_duplicate in payloads
        ],
    )
    assert_same_rows(
        warc.page_inventory(spark, f"{tmp_path}/seekable"),
        [
            (
                page_id,
                len(data),
                hashlib.sha256(data).hexdigest(),
                *(("revisit", 3) if is_duplicate else ("response", None)),
            )
            for page_id, data, is_duplicate in payloads
        ],
    )
