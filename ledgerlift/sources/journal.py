"""Job state persisted between runs: completion markers, bookmarks and staging state."""

import json
from typing import Any

from pyspark.sql import SparkSession

from ledgerlift.sources.storage import Location, join


class Journal:
    """An append-only log stored as a directory of small, sequentially numbered JSON files."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark, self.uri = spark, str(uri)

    def count(self) -> int:
        return Location(self.spark, self.uri).count("*.json")

    def last(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if there is none."""
        count = self.count()
        return json.loads(self._record(count).read_text()) if count else {}

    def append(self, **record: Any) -> None:
        """Append a record. Dates and timestamps are serialized as ISO strings."""
        self._record(self.count() + 1).create_text(json.dumps(record, default=str))

    def _record(self, sequence_number: int) -> Location:
        return Location(self.spark, join(self.uri, f"{sequence_number:08d}.json"))
