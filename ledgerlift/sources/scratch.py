"""Working space in the cluster's shared folder, `spark.checkpoint.dir`."""

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerlift.errors import InvalidArgument
from ledgerlift.sources.metrics import measured
from ledgerlift.sources.storage import Location, join


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise InvalidArgument(
            "set spark.checkpoint.dir to a folder shared by the cluster"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlift-"))
    return context.getCheckpointDir()


def resolve_work_dir(spark: SparkSession, work_dir: str | None = None) -> str:
    """Return the directory for a job's tables and progress: `work_dir` or a new shared path."""
    return (
        str(work_dir)
        if work_dir
        else join(get_shared_dir(spark), f"ledgerlift-{uuid4().hex}")
    )


class ScratchCopy:
    """A DataFrame materialized to a new directory so that it survives executor loss.

    The copy is created under `parent`, or in the shared directory by default. Reading it starts a
    fresh lineage with exact size statistics. `metrics` holds the values of the given aggregates,
    observed during the write. When used as a context manager, the copy is deleted on exit.
    """

    def __init__(
        self, rows: DataFrame, parent: str | None = None, /, **metrics: Column
    ):
        spark = rows.sparkSession
        self.uri = join(parent, uuid4().hex) if parent else resolve_work_dir(spark)
        self.metrics = measured(
            rows, metrics, lambda observed: observed.write.parquet(self.uri)
        )
        self.rows = spark.read.schema(rows.schema).parquet(self.uri)
        self._own_folder = Location(spark, self.uri)

    def __enter__(self) -> "ScratchCopy":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete this copy's directory."""
        self._own_folder.file_system.delete(self._own_folder.path, True)

    def discard_on_exit(self) -> "ScratchCopy":
        """Mark this copy's directory for deletion when the application exits."""
        self._own_folder.file_system.deleteOnExit(self._own_folder.path)
        return self


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage so that a plan can reuse them without recomputation."""
    return ScratchCopy(rows).discard_on_exit().rows
