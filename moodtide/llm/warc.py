"""Write web archives (WARC 1.1) with revisit records for duplicates, and read them with recovery from corruption.

Records are built and parsed with column expressions. Python is used only to compress them and locate them in a file.
"""

import io
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodtide.errors import InputError
from moodtide.llm.arrays import map_texts
from moodtide.llm.rows import text_or_empty, flag_candidate_rows
from moodtide.llm.warc_salvage import recover_records
from moodtide.sources import filesystem
from moodtide.sources.listing import open_file
from moodtide.sources.tables import reading
from moodtide.workspace import materialize

MAX_RECORD_BYTES = 512 * 1024**2

# Archives above this size are streamed through Arrow's file systems instead of being loaded by Spark.
LARGE_ARCHIVE_BYTES = 32 * 1024**2

_COMPRESSION_LEVEL = 3
_BATCH_BYTES = 4 * 1024**2
_RECORD_NAMESPACE = "urn:moodtide:page"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
        "payload_start": pa.int32(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one record per page to the new or empty directory ``path``, with one ``.warc.gz`` file per task.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the
    lowest ``page_id`` is written as a response and the rest as revisits with no payload. Each record is a gzip member.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``; spaces and control characters in URLs are
    percent-encoded. Null ids sort last. Every row is written; rows with the same id and payload get the same record
    type and record id.
    """
    spark = pages.sparkSession
    if not filesystem.is_missing_or_empty(spark, path):
        raise InputError(f"{path} is not empty, so no archives are written there.")
    records = _build_records(
        _with_revisit_targets(pages, min_revisit_bytes), date or datetime.now(UTC)
    )
    members = records.select(
        map_texts(F.col("record"), _gzip_without_last_byte, "binary").cast("string")
    )
    # Spark's text sink writes bytes unchanged and commits each task exactly once, even if the task is rerun.
    members.write.mode("append").text(path, compression="none", lineSep="\0")
    for part_file in filesystem.glob_paths(spark, path, "part-*.txt"):
        filesystem.move(spark, part_file, f"{part_file.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    large_archive_bytes: int = LARGE_ARCHIVE_BYTES,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into intact records and gaps (skipped byte ranges).

    Every row has its source ``path``, ``offset`` and ``length``. A gap adds only ``damage``, the error at its start;
    records or members larger than ``max_record_bytes`` are also reported as gaps. A record has ``record_type``,
    ``record_id``, ``url``, ``payload``, ``payload_bytes`` and ``payload_digest``. For a revisit, the last two describe
    the referenced payload. ``page_id`` and ``refers_to`` are set for records written by ``write_archives``.

    Files whose names start with ``_`` or ``.`` are treated as uncommitted output and skipped.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    with reading(path):
        files = reader.load(path)
    sources = files.select("path", F.lit(None).cast("binary").alias("content"))
    # Hadoop's local file system verifies sidecar checksums, so it would reject a corrupt file entirely.
    if not filesystem.qualify_path(spark, path).startswith("file:"):
        is_large = F.col("length") > large_archive_bytes
        sources = sources.where(is_large).union(
            files.where(~is_large).select("path", "content")
        )
    return _parse_entries(
        sources.mapInArrow(
            partial(_read_entries, max_record_bytes), from_arrow_schema(_ENTRY_SCHEMA)
        )
    )


def intact_records(entries: DataFrame) -> DataFrame:
    """Filter the output of ``read_archives`` to intact records."""
    return entries.where(F.col("damage").isNull()).drop("damage")


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return ``path``, ``offset``, ``length`` and ``damage`` for each byte range that ``read_archives`` skipped."""
    return entries.where(F.col("damage").isNotNull()).select(
        "path", "offset", "length", "damage"
    )


def archived_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each response and revisit in materialized ``intact_records``.

    A revisit gets its response's payload, or null if the response is missing. Invalid UTF-8 is replaced with U+FFFD.
    Records from other writers use a hash of the record id as ``page_id``. Responses without revisits bypass the join.
    """

    def select_records(record_type: str, response_id_col: str) -> DataFrame:
        join_key = F.struct("payload_digest", F.col(response_id_col).alias("response"))
        return records.where(F.col("record_type") == record_type).withColumn(
            "row", join_key
        )

    responses = select_records("response", "page_id")
    revisits = select_records("revisit", "refers_to").drop("payload")
    revisit_keys = revisits.select("row").distinct()
    revisited = (
        flag_candidate_rows(responses, revisit_keys)
        .where("suspect")
        .join(revisit_keys, "row", "left_semi")
    )
    payloads = materialize(
        revisited.select("row", "payload").dropDuplicates(["row"]), "revisited-payloads"
    )

    is_moodtide_record = F.col("record_id").startswith(f"<{_RECORD_NAMESPACE}:")
    return responses.unionByName(revisits.join(payloads, "row", "left")).select(
        F.when(is_moodtide_record, F.col("page_id"))
        .otherwise(F.xxhash64("record_id"))
        .alias("page_id"),
        "url",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the lowest page id per duplicate payload. Uses SHA-256, as SHA-1 collisions can be forged."""
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", text_or_empty("html").alias("payload")
    )
    payloads = payloads.withColumn("identity", F.unhex(F.sha2("payload", 256)))
    eligible = payloads.where(F.octet_length("payload") >= min_revisit_bytes)
    originals = eligible.groupBy("identity").agg(
        F.min("page_id").alias("original"), F.count("*").alias("count")
    )
    return payloads.join(
        materialize(originals.where(F.col("count") > 1), "repeated-payloads"),
        "identity",
        "left",
    )


def _build_records(pages: DataFrame, date: datetime) -> DataFrame:
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    block = F.concat(
        _format_header("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    blocks = pages.withColumn("block", block)
    hashed = blocks.withColumns(
        {"payload_sha1": F.sha1("payload"), "block_sha1": F.sha1("block")}
    )

    def build_record_id(id_col: str) -> Column:
        return F.concat(
            F.lit("<"),
            F.concat_ws(":", F.lit(_RECORD_NAMESPACE), id_col, "payload_sha1"),
            F.lit(">"),
        )

    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Profile": F.when(
            is_revisit,
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("payload_sha1"))),
        "WARC-Block-Digest": F.concat(F.lit("sha1:"), _base32(F.col("block_sha1"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block"),
        "WARC-Target-URI": _escape_header_url(
            F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
        ),
    }
    return hashed.select(
        F.concat(
            _format_header("WARC/1.1", warc_fields), "block", F.lit("\r\n\r\n")
        ).alias("record")
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _escape_header_url(url: Column) -> Column:
    def escape_char(char: Column) -> Column:
        return F.when(char <= " ", F.concat(F.lit("%"), F.hex(char))).otherwise(char)

    return F.when(
        url.rlike(r"[\x00-\x20]"),
        F.array_join(F.transform(F.split(url, ""), escape_char), ""),
    ).otherwise(url)


def _base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 Base32. Every ten hex digits map to eight Base32 characters."""
    parts = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.translate(
        F.concat(*parts),
        string.digits + string.ascii_uppercase[:22],
        f"{string.ascii_uppercase}234567",
    )


def _parse_entries(entries: DataFrame) -> DataFrame:
    def get_field(name: str, header: Column = F.col("header")) -> Column:
        return F.get(
            F.regexp_extract_all(header, F.lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)"), 1), 0
        )

    def parse_page_id(record_id: Column) -> Column:
        return F.regexp_extract(
            record_id, f"^<{_RECORD_NAMESPACE}:(-?[0-9]+):", 1
        ).try_cast("bigint")

    http_header = F.substring("block", 1, "payload_start").cast("string")
    payload = F.substr("block", F.col("payload_start") + 1)
    columns = {
        "record_type": get_field("WARC-Type"),
        "record_id": get_field("WARC-Record-ID"),
        "payload": payload,
    }
    records = entries.withColumns(columns).withColumn("sha1", F.sha1("payload"))

    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = get_field("Content-Length", http_header).try_cast("bigint")
    declared_digest = F.substring_index(get_field("WARC-Payload-Digest"), ":", -1)
    return records.select(
        "path",
        "offset",
        "length",
        "damage",
        "record_type",
        "record_id",
        get_field("WARC-Target-URI").alias("url"),
        parse_page_id(F.col("record_id")).alias("page_id"),
        parse_page_id(get_field("WARC-Refers-To")).alias("refers_to"),
        "payload",
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(_base32(F.col("sha1")))
        .alias("payload_digest"),
    )


def _gzip_without_last_byte(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte, which the text sink adds back as its line separator.

    That byte is the most significant byte of the uncompressed size. It is nonzero for records of 16 MB or more, so an
    empty member is appended to make those end in zero.
    """
    compress = partial(zlib.compress, level=_COMPRESSION_LEVEL, wbits=31)
    members = map(compress, records.cast(pa.binary()).to_pylist())
    return pa.array(
        [(member + compress(b"") if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def _read_entries(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    ):
        with (
            io.BytesIO(content.as_py()) if content.is_valid else open_file(path)
        ) as archive:
            for entry in recover_records(archive, max_record_bytes):
                block = entry.block or b""
                rows.append((path, *entry, _payload_start(block)))
                buffered_bytes += len(block) + len(entry.header or path)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_ENTRY_SCHEMA)


def _payload_start(block: bytes) -> int:
    """Return the payload offset: the end of the header for an HTTP response, or 0 for any other block."""
    if not block.startswith(b"HTTP/"):
        return 0
    end = block.find(b"\r\n\r\n")
    return len(block) if end < 0 else end + 4
