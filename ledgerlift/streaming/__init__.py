"""Structured Streaming jobs. Each resumes from its work directory on restart."""

from ledgerlift.streaming.correction_matches import stream_correction_matches
from ledgerlift.streaming.customer_tables import (
    stream_customer_totals,
    stream_customer_upsert,
    stream_enrich_live_customers,
)
from ledgerlift.streaming.loads import stream_deduplicate, stream_enrich_load
from ledgerlift.streaming.monitors import (
    stream_category_windows,
    stream_quality_counters,
)

__all__ = [
    "stream_category_windows",
    "stream_correction_matches",
    "stream_customer_totals",
    "stream_customer_upsert",
    "stream_deduplicate",
    "stream_enrich_live_customers",
    "stream_enrich_load",
    "stream_quality_counters",
]
