"""Helpers for running this package's functions on Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlift.llm.arrays import find_runs, slice_by_weight
from ledgerlift.sources.shipping import ship_library

Batches = Iterable[pa.RecordBatch]
Rebatcher = Callable[[Batches], Batches]

# Text expands into arrays of about 40 bytes per character. This limit keeps them in CPU cache.
_TEXT_BYTES_PER_BATCH = 256 * 1024


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
    rebatcher: Rebatcher = iter,
) -> DataFrame:
    """Apply `func`, which yields lists of output columns, to each batch from `rebatcher`."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatcher(batch for batch in batches if batch.num_rows):
            for columns in func(batch):
                yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def rebatch_by_bytes(
    column: str = "text", limit: int = _TEXT_BYTES_PER_BATCH
) -> Rebatcher:
    """Return a rebatcher that splits batches into about `limit` bytes of `column` each.

    A single value larger than the limit is kept whole.
    """
    return lambda batches: (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], limit)
    )


def slice_by_bytes(
    values: pa.Array, limit: int = _TEXT_BYTES_PER_BATCH
) -> Iterator[slice]:
    """Return slices of about `limit` bytes each, as used by `rebatch_by_bytes`."""
    return slice_by_weight(pc.binary_length(values).to_numpy().astype(np.int64), limit)


def rebatch_by_group(*keys: str) -> Rebatcher:
    """Return a rebatcher that splits only at group boundaries.

    Input must be sorted by `keys`, and each group must fit in memory.
    """

    def rebatch(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            last_group_start = find_runs(*columns_to_numpy(batch, *keys))[0][-1]
            if last_group_start or (
                buffered and buffered[-1][-1:].select(keys) != batch[:1].select(keys)
            ):
                yield pa.concat_batches([*buffered, batch[:last_group_start]])
                buffered = []
            buffered.append(batch[last_group_start:])
        yield from whole_partition(buffered)

    return rebatch


def whole_partition(batches: Batches) -> Batches:
    """Concatenate a partition's batches into one. The partition must fit in memory."""
    buffered = list(batches)
    return [pa.concat_batches(buffered)] if buffered else []


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def encode_utf8(text: Column | str = "text") -> Column:
    """Cast text to binary so malformed UTF-8 can pass through Arrow. Nulls become empty bytes."""
    return coalesce(text, lit("")).cast("binary")


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode a column produced by `encode_utf8`, replacing malformed bytes with U+FFFD."""
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]
