"""Enrich, load, audit and maintain customer transactions with Apache Spark."""

from ledgerlift.operators.enrich import enrich
from ledgerlift.operators.quality import RecordCounts, count_records
from ledgerlift.plans.gated import QualityGate, Rule
from ledgerlift.sources.journal import Journal
from ledgerlift.sources.sinks import ParquetFolder
from ledgerlift.sources.tables import ParquetTable

__all__ = [
    "Journal",
    "ParquetFolder",
    "ParquetTable",
    "QualityGate",
    "RecordCounts",
    "Rule",
    "count_records",
    "enrich",
]
