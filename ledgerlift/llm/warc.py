"""Write pages to WARC archives and recover intact records from possibly corrupt archives.

Reads and writes use Spark's built-in file sources, so any Hadoop file system is supported and
task retries do not produce duplicate records.
"""

import logging
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    substring_index,
    unhex,
    when,
)

from ledgerlift.errors import LoadError
from ledgerlift.llm.frames import require_positive
from ledgerlift.llm.warc_format import (
    Gap,
    Record,
    digest,
    serialise_record,
    recover_records,
)
from ledgerlift.llm.workers import Batches, rebatch_by_bytes, map_batches, encode_utf8
from ledgerlift.operators.skew import join_dimension
from ledgerlift.sources.scratch import ScratchCopy
from ledgerlift.sources.shipping import ship_library
from ledgerlift.sources.storage import Location, join

log = logging.getLogger(__name__)

GAP_RECORD_TYPE = "gap"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ROW_BYTES_PER_BATCH = 4 * 2**20
_COLUMN_TYPES = {
    "file": "string",
    "start": "long",
    "end": "long",
    "record_type": "string",
    "reason": "string",
    "record_id": "string",
    "refers_to_record": "string",
    "page_id": "long",
    "url": "string",
    "payload": "binary",
    "payload_digest": "string",
}


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 32 * 2**20,
) -> None:
    """Write one gzipped record per page into `.warc.gz` files of about `archive_bytes`.

    Pages with identical `html` of at least `min_revisit_bytes` are deduplicated: rows with the
    largest `page_id` become response records and the rest become revisit records. A null id sorts
    lowest. Null `html` is written as an empty payload and a null `url` as `about:blank`. Invalid
    URL characters are percent-encoded. Other columns are ignored. `output_dir` must not already
    exist.
    """
    require_positive(archive_bytes=archive_bytes)
    spark = pages.sparkSession
    ship_library(spark)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        col("page_id").cast("long"),
        encode_utf8(coalesce("url", lit("about:blank"))).alias("url"),
        encode_utf8("html").alias("payload"),
        unhex(sha2(encode_utf8("html"), 256)).alias("content"),
    )
    duplicates = (
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )

    def serialise_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_bytes("payload")(batches)
            for row in batch.to_pylist()
        )
        members = (_gzip(_build_capture_record(warc_date, **row)) for row in rows)
        for archive in _build_archives(members, archive_bytes):
            yield pa.record_batch({"archive": pa.array([archive[:-1]], pa.binary())})

    with ScratchCopy(duplicates) as originals:
        joined = join_dimension(captures, originals.rows, "content", "left")
        archives = joined.mapInArrow(serialise_partition, "archive binary").select(
            col("archive").cast("string")
        )
        # The text writer preserves raw bytes, and `lineSep` restores the stripped final zero byte.
        archives.write.option("maxRecordsPerFile", 1).text(
            str(output_dir), "none", lineSep="\0"
        )
    for name in Location(spark, output_dir).names("part-*.txt"):
        part_file = Location(spark, join(output_dir, name))
        warc_file = Location(
            spark, join(output_dir, name.removesuffix(".txt") + ".warc.gz")
        )
        if not part_file.file_system.rename(part_file.path, warc_file.path):
            raise LoadError(f"could not rename {part_file.path}")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per intact record or corrupt byte range.

    Every row has its source `file` and its `start` and `end` byte offsets. A corrupt range has the
    `record_type` `gap` and the `reason` it was quarantined. A record has its type, `record_id`,
    `refers_to_record`, `page_id` and `url` where present, plus its `payload` and `payload_digest`.
    A revisit has a null payload and takes its digest from the header.

    Each task holds one file in memory at a time, and Spark cannot read files larger than 2 GB.
    """

    def parse_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for file, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, batch_bytes = [], 0
            for item in recover_records(content.as_py()):
                rows.append({"file": file, **_item_to_row(item)})
                batch_bytes += (
                    len(rows[-1].get("payload") or b"") + item.end - item.start
                )
                if batch_bytes >= _ROW_BYTES_PER_BATCH:
                    yield [[row.get(name) for row in rows] for name in _COLUMN_TYPES]
                    rows, batch_bytes = [], 0
            yield [[row.get(name) for row in rows] for name in _COLUMN_TYPES]

    files = spark.read.format("binaryFile").load(str(path)).select("path", "content")
    return map_batches(
        files, parse_batch, ", ".join(map(" ".join, _COLUMN_TYPES.items()))
    )


def capture_index(records: DataFrame) -> DataFrame:
    """Return the full payload size and digest of each response and revisit from `read_warc`.

    `refers_to` is the page id of the response that a revisit references. Both it and
    `payload_bytes` are null if that response is missing. Logs the count and total size of any gaps.
    """
    metadata = records.withColumn("size", length("payload").cast("long")).drop(
        "payload"
    )
    gap_bytes = when(col("record_type") == GAP_RECORD_TYPE, col("end") - col("start"))
    scratch = ScratchCopy(metadata, gaps=count(gap_bytes), bytes=F.sum(gap_bytes))
    if scratch.metrics["gaps"]:
        log.warning("quarantined %(bytes)d bytes in %(gaps)d gaps", scratch.metrics)
    captures = scratch.discard_on_exit().rows
    responses = captures.filter("record_type = 'response'")
    targets = responses.groupBy(col("record_id").alias("refers_to_record")).agg(
        F.max("page_id").alias("refers_to"), F.max("size").alias("size")
    )
    revisits = captures.filter("record_type = 'revisit'").drop("size")
    resolved = join_dimension(revisits, targets, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        col("size").alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
        "file",
        "start",
        "end",
    )


def _build_capture_record(
    warc_date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    content: bytes,
    original: int | None,
) -> bytes:
    def build_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id}:{content.hex()}').urn}>"

    is_revisit = original not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": warc_date,
        # Escape WARC version strings so readers do not mistake the end of a URL for a new record.
        "WARC-Target-URI": quote(url, safe=punctuation).replace("WARC/1.", "WARC/1%2E"),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest(payload),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialise_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _gzip(content: bytes) -> bytes:
    return zlib.compress(content, level=3, wbits=31)


def _build_archives(members: Iterator[bytes], target_bytes: int) -> Iterator[bytes]:
    """Concatenate gzip members into archives of about `target_bytes` that end in a zero byte.

    Members under 16 MiB already end in one. An empty member is appended when needed.
    """
    for first_member in members:
        archive = bytearray(first_member)
        while len(archive) < target_bytes and (member := next(members, None)):
            archive += member
        yield bytes(archive + _gzip(b"") if archive[-1] else archive)


def _item_to_row(item: Record | Gap) -> dict:
    offsets = {"start": item.start, "end": item.end}
    if isinstance(item, Gap):
        return {**offsets, "record_type": GAP_RECORD_TYPE, "reason": item.reason}
    get_field = item.fields.get
    payload = None if get_field("warc-type") == "revisit" else item.payload
    id_match = re.fullmatch(r"-?[0-9]{1,19}", get_field("warc-page-id", ""))
    return {
        **offsets,
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "refers_to_record": get_field("warc-refers-to"),
        "page_id": (
            int(id_match[0])
            if id_match and -(2**63) <= int(id_match[0]) < 2**63
            else None
        ),
        "url": get_field("warc-target-uri"),
        "payload": payload,
        "payload_digest": (
            get_field("warc-payload-digest") if payload is None else digest(payload)
        ),
    }
