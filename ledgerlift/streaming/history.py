"""Table-backed streaming state, for jobs whose rows may arrive in any order.

Spark's state store evicts by watermark, drops late data, and does a key lookup for every row.
A history table retains all rows, ingests a backlog at the speed of a Parquet write, and is queried
with ordinary joins, so skewed keys are handled as in any batch job.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright
from pyspark.sql.types import StructType

from ledgerlift.operators.sizing import can_broadcast
from ledgerlift.schemas import LONG, build_schema
from ledgerlift.streaming.batch_log import BatchLog

_KEY = "transaction_id"
_ID_BUCKET_BITS = 12
_MAX_ID_RANGES = 64


class TransactionHistory:
    """The rows of all micro-batches so far, in files sorted by `transaction_id`.

    Lookups filter on a set of id ranges and one `time` range. Parquet statistics let the scan skip
    all other data, so lookup cost does not grow with the age of the stream.
    """

    def __init__(self, spark: SparkSession, uri: str, schema: StructType, time: str):
        self._log = BatchLog(spark, uri, build_schema(schema, batch=LONG), _KEY)
        self._columns = schema.names
        self._time = col(time)

    def read(self) -> DataFrame:
        return self._log.read().select(self._columns)

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch idempotently and return its rows as stored."""
        self._log.append(rows.withColumn("batch", lit(batch_id).cast("long")), batch_id)
        return self._log.read().filter(col("batch") == batch_id).select(self._columns)

    def append_unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate `rows` within the batch and against earlier batches, then `append` them.

        Nulls match nulls and NaNs match NaNs. If the batch's ids are small enough to broadcast,
        only the stored rows with a matching id are shuffled.
        """
        rows = rows.select(self._columns)
        seen_df = self.earlier(batch_id, rows, self._time, self._time)
        keys = rows.select(_KEY).distinct()
        if can_broadcast(keys):
            seen_df = seen_df.join(broadcast(keys), _KEY, "left_semi").select(
                self._columns
            )
        return self.append(rows.distinct().subtract(seen_df), batch_id)

    def earlier(
        self, batch_id: int, probe_df: DataFrame, start: Column, end: Column
    ) -> DataFrame:
        """Return candidate matches from earlier batches: at least the rows that share an id with
        a `probe_df` row and whose timestamp is null or between that row's `start` and `end`.
        """
        history_df = self._log.read(batch_id).select(self._columns)
        if batch_id == 0:
            return history_df
        time_aggs = [F.min(start).cast("string"), F.max(end).cast("string")]
        min_id, max_id, *time_bounds = probe_df.agg(
            F.min(_KEY), F.max(_KEY), *time_aggs
        ).first()
        if min_id is None:
            return history_df.filter("false")
        in_window = self._time.between(
            *[lit(bound).cast("timestamp_ntz") for bound in time_bounds]
        )
        return history_df.filter(
            _id_range_filter(probe_df, max_id - min_id)
            & (in_window | self._time.isNull())
        )


def _id_range_filter(rows: DataFrame, id_span: int) -> Column:
    """Build a filter covering the ids with a bounded number of ranges, omitting the widest gaps."""
    bucket = shiftright(_KEY, max(id_span.bit_length() - _ID_BUCKET_BITS, 0))
    buckets = sorted(rows.groupBy(bucket).agg(F.min(_KEY), F.max(_KEY)).collect())
    _, min_ids, max_ids = zip(*buckets)
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: max_ids[i - 1] - min_ids[i]
    )
    starts = [0, *sorted(indices_by_gap[: _MAX_ID_RANGES - 1]), len(buckets)]
    ranges = [
        col(_KEY).between(min_ids[start], max_ids[end - 1])
        for start, end in zip(starts, starts[1:])
    ]
    return reduce(or_, ranges)
