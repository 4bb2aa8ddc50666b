"""Bookmark-based incremental load of rows that arrived since the last completed run."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerlift.functions.dates import (
    DEFAULT_BATCH_DATE,
    DateLike,
    timestamp_literal,
    parse_batch_date,
    parse_iso_datetime,
)
from ledgerlift.operators.enrich import extract_and_enrich
from ledgerlift.operators.extract import filter_loaded_before
from ledgerlift.schemas import ENRICHED_WITH_ID_SCHEMA, INT, build_schema
from ledgerlift.sources.files import ACCOUNTS, TRANSACTIONS, read_tables
from ledgerlift.sources.journal import Journal
from ledgerlift.sources.scratch import ScratchCopy, resolve_work_dir
from ledgerlift.sources.storage import join
from ledgerlift.sources.tables import ParquetTable


@dataclass(frozen=True)
class Bookmark:
    """High-water mark: runs up to `run_number` loaded all rows that arrived before `loaded_before`."""

    run_number: int = 0
    loaded_before: datetime = datetime.min


class IncrementalSource:
    """Assigns each source row to exactly one run based on its arrival time.

    New rows can still arrive with the latest `loaded_at` a run has seen. The bookmark therefore
    stays at that timestamp, and the boundary rows already processed are saved so that the next run
    can exclude them.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self._bookmarks = Journal(spark, uri)
        self._taken = ParquetTable(
            spark, join(uri, "taken_at_bookmark"), TRANSACTIONS.schema
        )

    def bookmark(self) -> Bookmark:
        last_entry = self._bookmarks.last()
        if not last_entry:
            return Bookmark()
        return Bookmark(
            last_entry["run_number"], parse_iso_datetime(last_entry["loaded_before"])
        )

    def take(
        self,
        transactions: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        until: DateLike | None = None,
    ) -> bool:
        """Call `write_batch` with the new rows and the run number, then advance the bookmark.

        If `until` is set, only rows that arrived before it are included. An interrupted run is
        retried with the same run number. If there can be no new rows, skip the run and return
        False. The rows are only readable until `write_batch` returns.
        """
        bookmark = self.bookmark()
        loaded_at = col("loaded_at")
        if until is not None and parse_iso_datetime(until) <= bookmark.loaded_before:
            return False
        df = filter_loaded_before(transactions.select(TRANSACTIONS.schema.names), until)
        with self._not_yet_taken(df, bookmark) as new_df:
            end_time = (
                new_df.agg(F.max(loaded_at)).first()[0]
                if until is None
                else parse_iso_datetime(until)
            )
            if end_time is None:
                return False
            next_bookmark = Bookmark(bookmark.run_number + 1, end_time)
            write_batch(
                new_df.filter(loaded_at <= timestamp_literal(end_time)),
                next_bookmark.run_number,
            )
        self._taken.append_once(
            df.filter(loaded_at == timestamp_literal(end_time)),
            _load_name_for_run(next_bookmark.run_number),
        )
        self._bookmarks.append(**asdict(next_bookmark))
        return True

    @contextmanager
    def _not_yet_taken(self, df: DataFrame, bookmark: Bookmark) -> Iterator[DataFrame]:
        """Yield the rows at or after the bookmark, excluding boundary rows already processed.

        `exceptAll` needs an extra scan that every downstream action would repeat, so its result
        is materialized. It is skipped if no boundary rows were processed.
        """
        loaded_at = col("loaded_at")
        start_time = timestamp_literal(bookmark.loaded_before)
        processed_df = self._taken.read([_load_name_for_run(bookmark.run_number)])
        if processed_df.isEmpty():
            yield df.filter(loaded_at >= start_time)
        else:
            with ScratchCopy(
                df.filter(loaded_at == start_time).exceptAll(processed_df)
            ) as late_arrivals:
                yield df.filter(loaded_at > start_time).union(late_arrivals.rows)


class BookmarkedLoad:
    """An incremental load that bookmarks by arrival time so late transactions are not missed."""

    def __init__(
        self, spark: SparkSession, work_dir: str, batch_date: DateLike | None = None
    ):
        self.batch_date = parse_batch_date(batch_date)
        schema = build_schema(ENRICHED_WITH_ID_SCHEMA, run_number=INT)
        self.target = ParquetTable(
            spark, join(work_dir, "arrived_transactions"), schema
        )
        self.arrivals = IncrementalSource(spark, join(work_dir, "bookmarks"))

    def run(
        self,
        transactions: DataFrame,
        customers: DataFrame,
        until: DateLike | None = None,
    ) -> None:
        """Load rows that arrived since the bookmark (before `until`, if set), then advance it."""
        self.arrivals.take(
            transactions,
            lambda df, run_number: self.write(df, customers, run_number),
            until,
        )

    def write(
        self, transactions: DataFrame, customers: DataFrame, run_number: int
    ) -> None:
        """Enrich and write one run's rows, replacing any output from an interrupted attempt."""
        enriched_df = extract_and_enrich(
            transactions, customers, self.batch_date, keep=["transaction_id"]
        )
        output_df = enriched_df.withColumn("run_number", lit(run_number))
        self.target.append_once(output_df, f"run-{run_number}")


def bookmark_incremental_load(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    batch_date: str = DEFAULT_BATCH_DATE,
    until: str | None = None,
) -> DataFrame:
    """Append rows that arrived since the last completed run (before `until`, if set)."""
    job = BookmarkedLoad(spark, resolve_work_dir(spark, work_dir), batch_date)
    job.run(*read_tables(spark, source_dir, TRANSACTIONS, ACCOUNTS), until)
    return job.target.read()


def _load_name_for_run(run_number: int) -> str:
    """Alternate between two load names so a failed run cannot overwrite the last bookmark's rows."""
    return "odd" if run_number % 2 else "even"
