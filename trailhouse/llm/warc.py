"""Web archives (WARC, ISO 28500): writing pages, making archives seekable, and reading them.

A file compressed as a single gzip stream is not splittable, so one task must read it from the start. The
normaliser decompresses it once, rewrites every record as a separate gzip member and writes a sidecar index of
offsets in JSON Lines. Any task can then read any record, and filtering the index prunes unneeded records.

Tasks stream the files through Arrow, so the folders must be on a file system that both Spark and Arrow
support, such as a shared mount or HDFS. The normaliser buffers at most one megabyte of a record at a time.
"""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substr,
    substring_index,
    when,
)

from trailhouse.llm import archives
from trailhouse.llm.columns import empty_if_null
from trailhouse.llm.tasks import map_batches, prepare_workers
from trailhouse.operators.joins import lookup_join
from trailhouse.session import stage_as_parquet
from trailhouse.sources.files import Location

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 100_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_HEADER_TERMINATOR = archives.RECORD_END.decode()
_INDEX_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in archives.INDEXED_FIELDS),
        "file string, offset long, length long",
    ]
)


def write_pages(
    pages: DataFrame,
    folder: str,
    *,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to a new folder, each file as one gzip stream.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as a response
    and the others as revisits that refer to it. Null ids sort last. Null HTML is treated as empty, a null URL becomes
    ``about:blank``, and spaces and control characters in a URL become ``%20``. Duplicate rows produce identical records.
    """
    payload = empty_if_null("html").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    duplicate_digests = (
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    records = lookup_join(
        hashed_pages, duplicate_digests.drop("copies"), ["digest"]
    ).select(_format_warc_record(date))
    options = {
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    records.write.options(**options).text(
        folder, compression="gzip", lineSep=_HEADER_TERMINATOR
    )


def normalise_archives(
    spark: SparkSession,
    source: str,
    target: str,
    level: int = 3,
    *,
    resume: bool = False,
    salvage: bool = False,
) -> int:
    """Rewrite each ``*.gz`` file in ``source`` as a seekable, indexed archive in the new folder ``target``.

    Returns the number of records written. Records are copied byte for byte, regardless of their type or the source's
    gzip member boundaries. With ``resume``, the folder may already exist and completed archives are skipped.

    A file that is truncated or contains non-WARC data fails the job. With ``salvage``, complete records are
    recovered from a file that is only truncated, and ``list_truncated_files`` reports it.
    """
    folder = Location(spark, target)
    if folder.exists() and not resume:
        raise FileExistsError(target)
    folder.make_folder()
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    )
    normalise_batch = partial(
        _normalise_warc_files,
        folder=folder.qualified(),
        level=level,
        resume=resume,
        salvage=salvage,
    )
    counts = map_batches(
        files.select("_metadata.file_path"), normalise_batch, "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def list_truncated_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each ``file`` in a folder whose source was truncated, with the number of ``whole_records`` recovered."""
    reader = spark.read.schema("file string, whole_records long")
    return reader.options(
        pathGlobFilter=f"*{archives.TRUNCATED_SUFFIX}", mode="FAILFAST"
    ).json(folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's id, type, target and referenced record, with its ``file``, ``offset`` and ``length``."""
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{archives.INDEX_SUFFIX}", mode="FAILFAST")
        .json(folder)
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the ``headers``, keyed by lowercase name, and the ``block`` of each record listed in ``index``."""
    prepare_workers(index.sparkSession)
    read_batches = partial(
        archives.read_members, folder=Location(index.sparkSession, folder).qualified()
    )
    return index.select("file", "offset", "length").mapInArrow(
        read_batches, "headers map<string, string>, block binary"
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records in a folder.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``page_id``, ``url`` and ``payload``. The payload is the
    HTTP body, or null for a revisit.
    """
    index = read_index(spark, folder).filter(col("record_type").isin(RESPONSE, REVISIT))
    headers, block = col("headers"), col("block")
    header_bytes = octet_length(
        substring_index(block.cast("string"), _HEADER_TERMINATOR, 1)
    ) + len(_HEADER_TERMINATOR)
    return read_records(index, folder).select(
        *(
            headers[archives.INDEXED_FIELDS[name]].alias(name)
            for name in ("record_id", "record_type", "refers_to")
        ),
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        when(headers["warc-type"] == RESPONSE, substr(block, header_bytes + 1)).alias(
            "payload"
        ),
    )


def page_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per archived page.

    Size and SHA-256 are computed from the bytes read back. A revisit gets the size and digest of its original
    response, with that response's page id in ``refers_to``. All three are null if the response is not in the folder.
    """
    metadata = struct(
        "page_id",
        length("payload").cast("long").alias("size"),
        sha2("payload", 256).alias("digest"),
    )
    pages = read_pages(spark, folder).select(
        "record_id", "record_type", "refers_to", metadata.alias("own")
    )
    records = stage_as_parquet(pages, "archived-pages")
    is_response = col("record_type") == RESPONSE
    responses = records.filter(is_response).select(
        col("record_id").alias("refers_to"), col("own").alias("original")
    )
    originals = responses.join(
        records.select("refers_to").distinct(), "refers_to", "left_semi"
    ).distinct()
    resolved_metadata = when(is_response, col("own")).otherwise(col("original"))
    return lookup_join(records, originals, ["refers_to"]).select(
        "own.page_id",
        resolved_metadata.size.alias("payload_bytes"),
        resolved_metadata.digest.alias("payload_digest"),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def _format_warc_record(date: str) -> Column:
    """Format a page as a WARC record, without the terminating blank lines."""
    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(col("original"))
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX),
        length("payload").cast("string"),
        lit(_HEADER_TERMINATOR),
    )
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": coalesce(
            regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), lit("about:blank")
        ),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat(
        concat_ws("\r\n", lit("WARC/1.1"), *lines),
        lit(_HEADER_TERMINATOR),
        http_header,
        body,
    )


def _record_id(page_id_col: str) -> Column:
    """Derive a version 8 UUID from the page id and payload digest.

    The id is deterministic, so it is stable across retries and a revisit can compute the id of its original.
    """
    hex_digest = sha2(concat_ws(":", "digest", col(page_id_col).cast("string")), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-a$4-$5>"
    )


def _normalise_warc_files(
    files: pa.RecordBatch, folder: str, level: int, resume: bool, salvage: bool
) -> list[pa.Array]:
    def normalise_file(source: str) -> int:
        name = source.rpartition("/")[2]
        target = (
            f"{folder}/{name}"
            if name.endswith(".warc.gz")
            else f"{folder}/{name}.warc.gz"
        )
        if resume and archives.is_normalised(target):
            return 0
        return archives.normalise_file(source, target, level, salvage)

    return [
        pa.array(
            [normalise_file(unquote(uri)) for uri in files["file_path"].to_pylist()],
            pa.int64(),
        )
    ]
