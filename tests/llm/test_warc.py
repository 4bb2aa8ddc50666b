"""Test WARC round trips and record recovery from deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlift.llm import capture_index, read_warc, write_warc
from ledgerlift.llm.queries import archived_pages
from ledgerlift.llm.warc_format import Gap, Record, serialise_record, recover_records
from tests.llm.corpus import random_text, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def record(number, block=None):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": number,
        "WARC-Date": "2025-01-01",
    }
    return serialise_record(
        headers, random_text(number, 40).encode() if block is None else block
    )


def record_blocks(items):
    return [item.block for item in items if isinstance(item, Record)]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.booleans(), st.integers(0, 4), st.floats(0, 1), st.integers(0, 500), st.binary()
)
def test_corrupt_record_does_not_affect_others(
    compressed, corrupt_index, offset_ratio, num_removed, inserted
):
    parts = [
        gzip.compress(record(number)) if compressed else record(number)
        for number in range(5)
    ]
    offset = int(offset_ratio * len(parts[corrupt_index]))
    parts[corrupt_index] = (
        parts[corrupt_index][:offset]
        + inserted
        + parts[corrupt_index][offset + num_removed :]
    )
    archive = b"".join(parts)
    items = list(recover_records(archive))
    all_blocks = [random_text(number, 40).encode() for number in range(5)]
    assert record_blocks(items) in (
        all_blocks,
        all_blocks[:corrupt_index] + all_blocks[corrupt_index + 1 :],
    )
    assert [item.start for item in items] + [len(archive)] == [0] + [
        item.end for item in items
    ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"noise \x1f\x8b\x08 WARC/1.1\r\n", "no version line"),
        (record(1)[:30], "truncated header"),
        (record(1).replace(b"Content-Length", b"Content-Lengths"), "malformed header"),
        (
            record(1, b"abc").replace(b"Length: 3", b"Length: 99999"),
            "wrong content length",
        ),
        (record(1, b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (gzip.compress(record(1))[:-8] + bytes(8), "corrupt gzip member"),
    ],
)
def test_gap_reports_failure_reason(damaged, reason):
    first, gap, last = recover_records(record(0) + damaged + record(2))
    assert (
        gap == Gap(first.end, first.end + len(damaged), reason)
        and last.start == gap.end
    )


def test_keeps_nested_record_as_payload_and_reads_multi_record_member():
    archive = record(0, record(9)) + record(1, b"")
    assert (
        record_blocks(recover_records(archive))
        == record_blocks(recover_records(gzip.compress(archive)))
        == [record(9), b""]
    )


@pytest.mark.parametrize(
    "tail", [b"", b"\xff" * 40_000], ids=["cut off", "overwritten"]
)
def test_recovers_records_before_corruption_in_single_gzip_member(tail):
    member = gzip.compress(b"".join(map(record, range(2000))))
    damaged = member[: len(member) // 2] + tail
    *recovered, gap, last = recover_records(damaged + gzip.compress(record(9)))
    assert 900 < len(recovered) <= 1000
    assert record_blocks(recovered) == [
        random_text(number, 40).encode() for number in range(len(recovered))
    ]
    assert (gap.start, gap.end) == (0, len(damaged)) and last.block == random_text(
        9, 40
    ).encode()


def test_skips_records_without_digest_in_corrupt_member():
    record_without_digest = record(0).replace(b"WARC-Block-Digest", b"X-Remark")
    member = gzip.compress(record_without_digest + record(1) + record(2))
    assert record_blocks(recover_records(member[:-30])) == [random_text(1, 40).encode()]


def test_corrupt_uncompressed_member_yields_no_duplicates():
    member = gzip.compress(record(0) + record(1) + record(2), compresslevel=0)
    assert record_blocks(recover_records(member[:-30])) == [
        random_text(number, 40).encode() for number in range(2)
    ]


def test_skips_repeated_version_lines_in_linear_time():
    start_time = time.process_time()
    gap, last = recover_records(b"WARC/1.1\r\n" * 200_000 + record(1))
    assert gap == Gap(0, last.start, "truncated header") and last.start == 2_000_000
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_pages_round_trip_with_revisits_referring_to_max_page_id(
    spark, tmp_path, setting, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    htmls = [
        None,
        "",
        "é😀\x00\r\n\r\nWARC/1.1\r\n",
        "x" * 17_000_000,
        *["<p>same</p>"] * 90,
    ]
    urls = [None, "http://a.example/é \r\nWARC-Type: x", "http://a.example/WARC/1.1"]
    rows = [(page_id, urls[page_id % 3], html) for page_id, html in enumerate(htmls)]
    pages = with_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    pages.write.parquet(str(tmp_path / "pages.parquet"))

    max_id_by_html = {html or "": page_id for page_id, html in enumerate(htmls)}
    actual = sorted(archived_pages(spark, str(tmp_path)).collect())
    for row, (page_id, _, html) in zip(actual, rows, strict=True):
        payload = (html or "").encode()
        canonical_id = max_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        assert row[:5] == (page_id, len(payload), digest, *type_and_reference)


def test_archives_are_valid_gzip_and_recoverable_after_corruption(
    spark, tmp_path, caplog
):
    rows = [
        (page_id, f"http://a.example/{page_id}", random_text(page_id, 200))
        for page_id in range(60)
    ]
    rows.append((60, "http://a.example/long", "x" * 17_000_000))
    intact_dir = tmp_path / "whole"
    damaged_dir = tmp_path / "damaged"
    write_warc(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(1),
        intact_dir,
        archive_bytes=20_000,
    )
    files = sorted(intact_dir.glob("*.warc.gz"))
    assert (
        sum(gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") for file in files)
        == 61
    )

    damaged_dir.mkdir()
    for file in files:
        content = bytearray(file.read_bytes())
        content[100:120] = random.Random(0).randbytes(20)
        (damaged_dir / file.name).write_bytes(content)
    actual = read_warc(spark, damaged_dir).collect()
    gaps = [row for row in actual if row.record_type == "gap"]
    recovered = {
        (row.page_id, row.url, row.payload.decode())
        for row in actual
        if row not in gaps
    }
    assert len(files) == len(gaps) > 2 and all(
        gap.start == 0 and gap.reason for gap in gaps
    )
    assert recovered < set(rows) and len(recovered) == len(rows) - len(gaps)
    assert capture_index(read_warc(spark, damaged_dir)).count() == len(recovered)
    assert f"{sum(gap.end for gap in gaps)} bytes in {len(gaps)} gaps" in caplog.text


def test_handles_duplicate_rows_null_ids_and_small_payloads(spark, tmp_path):
    rows = [(2, None, "long one"), (2, None, "long one"), (None, None, "long one")]
    rows += [(3, None, "tiny"), (4, None, "tiny")]
    write_warc(
        spark.createDataFrame(rows, PAGE_SCHEMA), tmp_path / "warc", min_revisit_bytes=5
    )
    index_df = capture_index(read_warc(spark, tmp_path / "warc")).orderBy("page_id")
    assert index_df.select("page_id", "record_type", "refers_to").collect() == [
        (None, "revisit", 2),
        *[(page_id, "response", None) for page_id in (2, 2, 3, 4)],
    ]


def test_handles_empty_input(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), tmp_path / "warc")
    assert capture_index(read_warc(spark, tmp_path / "warc")).count() == 0
