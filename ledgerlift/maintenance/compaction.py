"""Compact the small files left by repeated appends without changing the table's data."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from posixpath import dirname

import pyarrow as pa

from ledgerlift.errors import InvalidArgument
from ledgerlift.sources.appended import AppendedTable, file_at

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionResult:
    """File counts before and after compaction, and replaced files their owner must still delete."""

    files_before: int
    files_after: int
    obsolete: list[str]


def compact(table: AppendedTable, file_rows: int = 100_000) -> CompactionResult:
    """Compact files with fewer than `file_rows / 2` rows, leaving at most one per partition.

    Compacted files hold 0.5 to 1.5 times `file_rows` rows, except for the last in each partition.
    Only the footers of other files are read. If compaction is interrupted, `table.read()` still
    returns every row exactly once. Rerunning a completed compaction rewrites nothing.

    Replaced files that `table` did not write are returned as `obsolete` instead of being deleted.
    Delete them and rerun to move the compacted files into place. Further compaction is blocked
    until then.
    """
    if file_rows < 1:
        raise InvalidArgument(f"file_rows must be at least 1, got {file_rows}")
    obsolete = table.finish_swap()
    row_counts = table.read().groupBy("file_path").count().collect()
    if obsolete:
        return _log_compaction(
            CompactionResult(len(row_counts), len(row_counts), obsolete)
        )

    rows_per_file = dict.fromkeys(table.files(), 0) | {
        file_at(path): count for path, count in row_counts
    }
    bins = [
        files
        for files in _bin_pack_small_files(rows_per_file, file_rows)
        if len(files) > 1
    ]
    bin_by_file = {file: bin_id for bin_id, files in enumerate(bins) for file in files}
    if bins:
        paths = [path for path, _ in row_counts if file_at(path) in bin_by_file]
        plan = pa.table(
            {
                "file_path": paths,
                "_merge": [bin_by_file[file_at(path)] for path in paths],
            }
        )
        plan = table.spark.createDataFrame(plan, "file_path string, _merge int")
        # Skew is bounded: each join or shuffle key has at most one output file's worth of rows.
        binned_df = table.read_files(bin_by_file).join(plan, "file_path")
        obsolete = table.replace(
            bin_by_file, binned_df.repartitionById(len(bins), "_merge")
        )
    files_written = sum(any(map(rows_per_file.get, files)) for files in bins)
    return _log_compaction(
        CompactionResult(
            len(rows_per_file),
            len(rows_per_file) - len(bin_by_file) + files_written,
            obsolete,
        )
    )


def _bin_pack_small_files(
    rows_per_file: dict[str, int], file_rows: int
) -> Iterator[list[str]]:
    """Group each partition's small files into bins, closing a bin once it reaches `file_rows`."""
    small_files = sorted(
        file for file, count in rows_per_file.items() if 2 * count < file_rows
    )
    for _, partition_files in groupby(small_files, dirname):
        bin_files, bin_rows = [], 0
        for file in partition_files:
            bin_files.append(file)
            bin_rows += rows_per_file[file]
            if bin_rows >= file_rows:
                yield bin_files
                bin_files, bin_rows = [], 0
        yield bin_files


def _log_compaction(result: CompactionResult) -> CompactionResult:
    log.info("compacted %d files into %d", result.files_before, result.files_after)
    if result.obsolete:
        log.warning(
            "%d replaced files await removal by their owner", len(result.obsolete)
        )
    return result
