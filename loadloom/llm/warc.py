"""Read and write WARC 1.1 files through Spark's built-in data sources, so any file system Spark supports works.

A record is a row of ``header`` and ``payload``. The header holds the exact bytes that precede the payload: the WARC
fields and, for an HTTP message, the HTTP header. A serialized record is the header, the payload and a blank line.
"""

import gzip
import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.shards import (
    parse_arrow_schema,
    to_record_batch,
    get_shard_bytes,
    iter_shards,
)
from loadloom.operators.groups import join_group_stats
from loadloom.sources.workspace import (
    change_suffixes,
    materialize,
    eager_shuffle_cleanup,
)

MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Extension fields for the page id and, in a revisit record, the id of the page that holds the payload.
PAGE_ID_FIELD = "Page-ID"
REFERRED_PAGE_FIELD = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_RECORD_SCHEMA = (
    "file string, position long, header binary, payload binary, problem string"
)

# The reader loads a whole file into memory, so files are kept small.
_RECORDS_PER_FILE = 2000
_GZIP_LEVEL = 4
_READ_CHUNK_BYTES = 1 << 20


def pages_to_records(
    pages: DataFrame,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each ``page_id, url, html`` row to a WARC record with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256. The page with the largest id becomes a
    response record, and its duplicates become revisit records that reference it and store no payload.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and a null id sorts first. Rows tied for the
    largest id all become responses. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(
        "page_id", _encode_uri(F.col("url")).alias("uri"), payload.alias("payload")
    )
    df = df.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "id", _record_id("page_id", "uri", "digest")
    )
    by_digest = df.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(F.struct("page_id", "uri", "id")).alias("original"),
        F.count("*").alias("copies"),
    )
    originals = materialize(
        originals.where(F.col("copies") > 1).drop("copies"), "originals"
    )
    df = join_group_stats(df, originals, "id", ["digest"], "left")

    is_revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("original.page_id")
    )
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("id"),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("uri"),
        PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        REFERRED_PAGE_FIELD: F.when(is_revisit, F.col("original.page_id")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(stored_payload),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return df.select(
        header.cast("binary").alias("header"), stored_payload.alias("payload")
    )


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write records to ``.warc.gz`` files in a new directory, compressing each as a separate gzip member."""
    shard_bytes = get_shard_bytes(records.sparkSession)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, "payload", shard_bytes):
            contents = zip(shard["header"].to_pylist(), shard["payload"].to_pylist())
            members = [
                _gzip_with_trailing_zero(header + (payload or b"") + _RECORD_END)[:-1]
                for header, payload in contents
            ]
            yield pa.record_batch([pa.array(members, pa.binary())], ["member"])

    # Spark has no binary sink. Its text sink writes bytes unchanged and commits files safely, but appends a separator
    # to each row. Each member's trailing zero byte is therefore stripped, and the NUL line separator restores it.
    members = records.select("header", "payload").mapInArrow(compress, "member binary")
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    )
    with eager_shuffle_cleanup(records.sparkSession):
        writer.text(output_dir, compression="none", lineSep="\0")
    change_suffixes(records.sparkSession, output_dir, ".txt", ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file, position, header, payload, problem``.

    ``position`` is the record's index within its file. ``problem`` is null unless the payload does not match the
    record's declared digest. For a truncated or malformed file, the last row has a ``problem`` and no content.
    """
    shard_bytes = get_shard_bytes(spark)
    arrow_schema = parse_arrow_schema(_RECORD_SCHEMA)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file, content in (
            pair for batch in batches for pair in zip(batch["path"], batch["content"])
        ):
            for position, (header, payload, error) in enumerate(
                _iter_file_records(content.as_py())
            ):
                rows.append((file.as_py(), position, header, payload, error))
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= shard_bytes:
                    yield to_record_batch(list(zip(*rows)), arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(list(zip(*rows)), arrow_schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(parse, _RECORD_SCHEMA)
    )


def warc_field(name: str) -> Column:
    """Extract a WARC field from the ``header`` column, or null if it is absent. The HTTP header is not searched."""
    fields = F.substring_index(F.decode("header", "ISO-8859-1"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(fields, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def _encode_uri(url: Column) -> Column:
    """Percent-encode everything except visible ASCII. A line break in a URL would otherwise terminate the field."""
    encoded = F.transform(
        F.split(url, ""),
        lambda char: F.when(char.between("!", "~"), char).otherwise(
            F.regexp_replace(F.hex(char), "..", "%$0")
        ),
    )
    escaped_url = F.when(url.rlike("[^!-~]"), F.array_join(encoded, "")).otherwise(url)
    return F.when(url != "", escaped_url).otherwise("about:blank")


def _record_id(*columns: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same bytes."""
    hex_digest = F.md5(F.concat_ws(" ", *columns))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _gzip_with_trailing_zero(record: bytes) -> bytes:
    """Gzip a record so that the output ends in a zero byte.

    A gzip member ends with the high byte of its uncompressed size. If that is nonzero, an empty member is appended.
    """
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _iter_file_records(content: bytes) -> Iterator[tuple[bytes, bytes, str | None]]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(
            pa.CompressedInputStream(pa.BufferReader(content), "gzip")
        )
    try:
        while line := stream.readline():
            if line.strip():
                yield _parse_record(line, stream)
    except (OSError, ValueError) as error:
        yield b"", b"", f"unreadable from here on: {error}"


def _parse_record(
    version_line: bytes, stream: BinaryIO
) -> tuple[bytes, bytes, str | None]:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("no record starts here")
    lines = [version_line]
    while lines[-1].strip():
        lines.append(stream.readline())
    header = b"".join(lines)
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(b":") for line in lines)
    }
    if not fields.get(b"content-length", b"").isdigit():
        raise ValueError("the record has no length")
    block = _read_exactly(stream, int(fields[b"content-length"]))
    payload_start = 0
    if fields.get(b"content-type", b"").lower().startswith(b"application/http"):
        payload_start = (
            blank_line.end()
            if (blank_line := _BLANK_LINE.search(block))
            else len(block)
        )
    payload = block[payload_start:]
    is_valid = fields.get(b"warc-type") == b"revisit" or _matches_digest(
        payload, fields.get(b"warc-payload-digest", b"")
    )
    return (
        header + block[:payload_start],
        payload,
        None if is_valid else "the payload does not match its digest",
    )


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes in chunks, so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_CHUNK_BYTES)))
        if not chunks[-1]:
            raise ValueError("the record is cut off")
        length -= len(chunks[-1])
    return b"".join(chunks)


def _matches_digest(payload: bytes, declared_digest: bytes) -> bool:
    """Check the payload against a hex or base32 digest. A missing digest or an unknown algorithm passes."""
    algorithm, _, value = declared_digest.decode("latin-1").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return value == digest.hex() or value.rstrip("=") == b32encode(
        digest
    ).decode().lower().rstrip("=")
