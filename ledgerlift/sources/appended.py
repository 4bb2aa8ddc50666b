"""A partitioned Parquet table that supports appends and replacement of individual files."""

from collections.abc import Collection
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlift.errors import LoadError
from ledgerlift.schemas import STRING, build_schema
from ledgerlift.sources.footers import list_input_files
from ledgerlift.sources.journal import Journal
from ledgerlift.sources.sinks import APPEND, empty_dataframe, parquet_writer
from ledgerlift.sources.storage import Location, join


class AppendedTable:
    """A single-writer table with Hive-style partitioning on the `partition` column.

    File replacement is atomic. New files are written to a hidden staging directory, and once the
    swap is recorded in the journal, `read` uses them instead of the old files.

    An instance only deletes files it wrote, identified by a random prefix. A swap involving any
    other files stays pending, and external readers still see the old files, until their owner
    deletes them and `finish_swap` is called again.
    """

    def __init__(
        self, spark: SparkSession, uri: str, schema: StructType, partition: str
    ):
        self.spark = spark
        self.uri = str(uri)
        self.schema = schema
        self.partition = partition
        self._swaps = Journal(spark, join(uri, "_swaps"))
        self._own_prefix = f"part-{uuid4().hex}"

    def append(self, rows: DataFrame, max_file_rows: int = 0) -> None:
        """Append `rows` as one file per task and partition, split at `max_file_rows` if set."""
        self._write(rows, self.uri, max_file_rows)

    def read(self) -> DataFrame:
        """Read all rows, including the `file_path` and `file_name` metadata columns."""
        swap = self._swaps.last()
        if "staged" not in swap:
            return self._scan(self.uri, self._folders(self.uri))
        staging_uri = join(self.uri, swap["staged"])
        replaced_files = set(swap["replaced"])
        unchanged = self.read_files(
            [file for file in self.files() if file not in replaced_files]
        )
        return unchanged.union(self._scan(staging_uri, self._folders(staging_uri)))

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read only the given `files`, with the same columns as `read`."""
        return self._scan(self.uri, [join(self.uri, file) for file in files])

    def files(self) -> list[str]:
        """List the data files as relative `PARTITION_DIR/NAME` paths."""
        return self._files(self.uri)

    def replace(self, files: Collection[str], rows: DataFrame) -> list[str]:
        """Stage `rows` to replace `files`, one file per task and partition, then call `finish_swap`."""
        if self.finish_swap():
            raise LoadError(f"{self.uri} still holds the old files of an earlier swap")
        staging_dir = f"_staged/{self._own_prefix}-{uuid4().hex}"
        self._write(rows, join(self.uri, staging_dir), max_file_rows=0)
        self._swaps.append(staged=staging_dir, replaced=sorted(files))
        return self.finish_swap()

    def finish_swap(self) -> list[str]:
        """Complete a pending swap, or return the URIs of the old files blocking it."""
        swap = self._swaps.last()
        if "staged" not in swap:
            return []
        old_files = sorted(set(swap["replaced"]).intersection(self.files()))
        if not all(map(self._is_own, old_files)):
            return [join(self.uri, file) for file in old_files]
        root = Location(self.spark, self.uri)
        for file in old_files:
            if not root.file_system.delete(root.below(file), False):
                raise LoadError(f"could not remove {join(self.uri, file)}")
        for file in self._files(join(self.uri, swap["staged"])):
            target = root.below(file)
            root.file_system.mkdirs(target.getParent())
            if not root.file_system.rename(
                root.below(join(swap["staged"], file)), target
            ):
                raise LoadError(f"could not move {file} into {self.uri}")
        self._swaps.append(finished=True)
        if self._is_own(swap["staged"]):
            root.file_system.delete(root.below(swap["staged"]), True)
        return []

    def _is_own(self, relative_path: str) -> bool:
        return relative_path.partition("/")[2].startswith(self._own_prefix)

    def _write(self, rows: DataFrame, root: str, max_file_rows: int) -> None:
        writer = parquet_writer(rows.select(self.schema.names), APPEND)
        writer = writer.option("mapreduce.output.basename", self._own_prefix)
        writer.save(root, partitionBy=self.partition, maxRecordsPerFile=max_file_rows)

    def _folders(self, root: str) -> list[str]:
        names = Location(self.spark, root).names(f"{self.partition}=*")
        return [join(root, name) for name in names]

    def _files(self, root: str) -> list[str]:
        return sorted(
            map(file_at, list_input_files(self._scan(root, self._folders(root))))
        )

    def _scan(self, root: str, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(
                self.spark,
                build_schema(self.schema, file_path=STRING, file_name=STRING),
            )
        df = (
            self.spark.read.schema(self.schema).option("basePath", root).parquet(*paths)
        )
        return df.select(
            *self.schema.names, "_metadata.file_path", "_metadata.file_name"
        )


def file_at(file_path: str) -> str:
    """Convert a row's `file_path` to the relative path listed by `AppendedTable.files`."""
    return unquote("/".join(file_path.split("/")[-2:]))
