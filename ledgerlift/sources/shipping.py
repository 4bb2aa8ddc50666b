"""Distribute this library to the executors that run its Python functions."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.storage import Location

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_library = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so that executors can import it without installing it."""
    context = spark.sparkContext
    if context in _contexts_with_library or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    target = Location(spark, f"{resolve_work_dir(spark)}.zip")
    target.create(zip_buffer.getvalue())
    target.file_system.deleteOnExit(target.path)
    context.addPyFile(target.file_system.makeQualified(target.path).toUri().toString())
    _contexts_with_library.add(context)
