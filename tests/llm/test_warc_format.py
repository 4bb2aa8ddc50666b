"""Test record recovery from WARC archives with nested gzip members."""

import gzip

from ledgerlift.llm.warc_format import Gap, serialise_record, recover_records

WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:a>",
    "WARC-Date": "2025-01-01T00:00:00Z",
}


def wrap_block(block: bytes, layers: int) -> bytes:
    content = serialise_record(WARC_HEADERS, block)
    for _ in range(layers):
        content = gzip.compress(content)
    return content


def test_reads_double_gzipped_archive():
    assert [record.block for record in recover_records(wrap_block(b"page", 2))] == [
        b"page"
    ]


def test_excessive_nesting_yields_one_gap_and_later_records_are_recovered():
    # Simulate a malicious gzip member that exceeds the nesting limit.
    before = wrap_block(b"before", 1)
    malicious = wrap_block(b"buried", 1500)
    after = wrap_block(b"after", 1)
    first, gap, last = recover_records(before + malicious + after)
    assert (first.block, last.block) == (b"before", b"after")
    assert gap == Gap(
        len(before), len(before + malicious), "gzip members nested too deeply"
    )
