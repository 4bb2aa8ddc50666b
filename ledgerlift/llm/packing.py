"""Pack documents into training sequences that each mix the sources in target proportions.

Each source is a token queue, and sequences are filled by deficit round-robin: a queue is credited
its share of the remaining capacity, emits as many whole tokens as its credit allows, and carries
the deficit over to the next sequence. The state after any number of tokens has a closed form, so
each task computes the deficits left by earlier sequences without waiting for other tasks.
"""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    lit,
    rpad,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from ledgerlift.errors import InvalidArgument
from ledgerlift.llm.arrays import expand_ranges
from ledgerlift.llm.frames import require_positive, with_offsets
from ledgerlift.llm.tokens import tokenize
from ledgerlift.llm.workers import rebatch_by_bytes, map_batches, columns_to_numpy
from ledgerlift.operators.skew import join_dimension
from ledgerlift.sources.scratch import ScratchCopy, materialize

_ID_BYTES_PER_BATCH = 2 * 2**20
_ORDER_COLUMNS = ["doc_id", "content"]
_PIECE_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


class DeficitRoundRobin:
    """Schedule for filling sequences of `length` tokens from queues of given sizes and shares.

    A phase ends when a queue is exhausted, and its share is then redistributed proportionally.
    Queues with a zero share are served only after all others are exhausted.
    """

    def __init__(self, sizes: Sequence[int], shares: Sequence[Fraction], length: int):
        self.sizes = list(sizes)
        self.length = length
        self.total = sum(sizes)
        phases, remaining = [], list(sizes)
        while any(remaining):
            weights = [share if size else 0 for share, size in zip(shares, remaining)]
            weights = weights if any(weights) else remaining
            scale = min(
                Fraction(size) / weight
                for size, weight in zip(remaining, weights)
                if weight
            )
            phases.append([int(scale * weight) for weight in weights])
            remaining = [
                size - consumed for size, consumed in zip(remaining, phases[-1])
            ]
        # One row per queue and one column per phase.
        self._allotted = np.array(phases, np.int64).reshape(-1, len(sizes)).T
        self._with_later_queues = np.maximum(
            np.cumsum(self._allotted[::-1], axis=0)[::-1], 1
        )
        self._served_before = np.cumsum(self._allotted, axis=1) - self._allotted
        self._phase_starts = self._served_before.sum(axis=0)

    def served(
        self, queue: np.ndarray, num_sequences: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens consumed by the first `num_sequences` sequences.

        Returns the count for `queue` and the total for all preceding queues.
        """
        emitted = np.minimum(num_sequences * self.length, self.total)
        phase = np.searchsorted(self._phase_starts, emitted, "right") - 1
        remaining = emitted - self._phase_starts[phase]
        queue_tokens = np.zeros_like(remaining)
        preceding_tokens = np.zeros_like(remaining)
        for i in range(queue.max() + 1):
            consumed = _mul_div_round(
                remaining, self._allotted[i][phase], self._with_later_queues[i][phase]
            )
            remaining -= consumed
            consumed += self._served_before[i][phase]
            np.copyto(queue_tokens, consumed, where=queue == i)
            preceding_tokens += consumed * (queue > i)
        return queue_tokens, preceding_tokens

    def sequence_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Find the sequence containing the token at `position` in `queue` by binary search."""
        sequence = np.zeros_like(position)
        for bit in reversed(range((self.total // self.length).bit_length())):
            candidate = sequence + (1 << bit)
            sequence = np.where(
                self.served(queue, candidate)[0] <= position, candidate, sequence
            )
        return sequence

    def pieces(
        self, queue: np.ndarray, position: np.ndarray, num_tokens: np.ndarray
    ) -> tuple:
        """Split spans of queued tokens at sequence boundaries.

        Returns each piece's span index, start in the span, length, sequence and offset within it.
        """
        first = self.sequence_of(queue, position)
        last = self.sequence_of(queue, position + num_tokens - 1)
        span_idx, sequence = expand_ranges(first, last - first + 2)
        queue_tokens, preceding_tokens = self.served(queue[span_idx], sequence)
        start = np.clip(queue_tokens - position[span_idx], 0, num_tokens[span_idx])
        piece = np.flatnonzero(np.diff(start) > 0)
        offset_in_run = (position[span_idx] + start - queue_tokens)[piece]
        offset = np.diff(preceding_tokens)[piece] + offset_in_run
        return (
            span_idx[piece],
            start[piece],
            np.diff(start)[piece],
            sequence[piece],
            offset,
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 2048,
    mixture: Mapping[str, float] | None = None,
    min_run: int = 16,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of `length` tokens.

    Each piece has its document's `doc_id`, `source` and `doc_tokens`, its `start` in the document,
    its `length`, its `sequence_id` and `offset` in that sequence, and its token `ids` as
    little-endian uint32. Every token belongs to exactly one piece, and all sequences but the last
    are full. The result does not depend on input partitioning.

    `mixture` sets each listed source's share of every sequence until it is exhausted. Unlisted
    sources split the remainder by size. Those that would get fewer than `min_run` tokens per
    sequence share one queue with the null source, which limits the number of queues to about
    `length / min_run`. That queue interleaves whole documents in proportion to source size.

    A null or empty text is encoded as just `end_id`. Rows with duplicate or null ids are all
    packed. Columns other than `doc_id`, `source` and `text` are ignored.
    """
    require_positive(length=length, min_run=min_run)
    target_shares = {
        name: Fraction(share).limit_denominator()
        for name, share in (mixture or {}).items()
    }
    if sum(target_shares.values()) > 1 or any(
        share * length < 1 for share in target_shares.values()
    ):
        raise InvalidArgument(
            "shares must sum to 1 at most and each give a token per sequence"
        )

    texts = docs.select(
        col("doc_id").cast("long"), col("source").cast("string"), "text"
    )
    encoded, id_type = tokenize(texts, tokenizer_path, end_id)
    encoded = encoded.withColumn("content", xxhash64("source", "ids"))
    scratch = ScratchCopy(encoded, tokens=F.sum("tokens")).discard_on_exit()
    queue, schedule = _plan_queues(
        scratch.rows, scratch.metrics["tokens"] or 0, target_shares, length, min_run
    )
    assigned = scratch.rows.withColumn("queue", queue)
    queued = with_offsets(
        assigned.filter("queue > 0"), "queue", _ORDER_COLUMNS, col("tokens"), "position"
    )
    if schedule.sizes[0]:
        queued = queued.unionByName(_interleave_sources(assigned.filter("queue = 0")))

    def split_documents(batch: pa.RecordBatch) -> Iterator[list]:
        doc_idx, start, size, *placement = schedule.pieces(
            *columns_to_numpy(batch, "queue", "position", "tokens")
        )
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type).astype("<u4")
        byte_offsets = 4 * np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        doc_id, source, tokens = (
            batch.select(["doc_id", "source", "tokens"]).take(doc_idx).columns
        )
        pieces = pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers)
        yield [doc_id, source, start, size, tokens, *placement, pieces]

    return map_batches(
        queued,
        split_documents,
        _PIECE_SCHEMA,
        rebatch_by_bytes("ids", _ID_BYTES_PER_BATCH),
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`.

    Each row has `ids` padded to `length`, the unpadded token count `tokens`, and `piece_offsets`.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return pieces.groupBy("sequence_id").agg(
        rpad(ids, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        F.sum("length").alias("tokens"),
        sorted_pieces["offset"].alias("piece_offsets"),
    )


def _plan_queues(
    encoded: DataFrame,
    total_tokens: int,
    target_shares: dict[str, Fraction],
    length: int,
    min_run: int,
) -> tuple[Column, DeficitRoundRobin]:
    """Return the queue assignment column and the schedule. Small sources share queue 0."""
    sources = encoded.filter(col("source").isNotNull()).groupBy("source")
    sources = sources.agg(F.sum("tokens").alias("tokens"))
    has_target = col("source").isin(list(target_shares))
    sizes = dict(sources.filter(has_target).collect()) if target_shares else {}
    share_per_token = Fraction(1 - sum(target_shares.values())) / max(
        total_tokens - sum(sizes.values()), 1
    )
    min_share = Fraction(min_run, length)
    is_large = ~has_target & (
        col("tokens") * float(share_per_token) >= float(min_share)
    )
    sizes |= dict(sources.filter(is_large).collect())

    shares = {
        source: target_shares.get(source, size * share_per_token)
        for source, size in sizes.items()
    }
    order = sorted(shares, key=lambda source: (-shares[source], source))
    pooled_size = total_tokens - sum(sizes.values())
    schedule = DeficitRoundRobin(
        [pooled_size, *map(sizes.get, order)],
        [
            max(pooled_size * share_per_token, min_share) if share_per_token else 0,
            *map(shares.get, order),
        ],
        length,
    )
    queue = array_position(lit(order).cast("array<string>"), col("source"))
    return coalesce(queue, lit(0)), schedule


def _interleave_sources(pooled: DataFrame) -> DataFrame:
    """Add each row's `position` in the shared queue, ordered by relative offset in its source."""
    # Wrap the source in a struct so that null groups and joins like any other key.
    df = pooled.withColumn("origin", struct("source"))
    tokens = col("tokens")
    source_sizes = materialize(df.groupBy("origin").agg(F.sum(tokens).alias("size")))
    positioned = with_offsets(df, "origin", _ORDER_COLUMNS, tokens, "ahead")
    positioned = join_dimension(positioned, source_sizes, "origin", like=df)
    # Without per-source jitter, all single-document sources would get the same rank.
    jitter = shiftrightunsigned(xxhash64("source"), 32) / float(2**32)
    relative_offset = (col("ahead") + jitter * tokens) / col("size")
    rank = shiftleft(floor(relative_offset * (2**52 - 1)) - 2**51, 12)
    positioned = with_offsets(
        positioned, "queue", _ORDER_COLUMNS, tokens, "position", rank
    )
    return positioned.select(*pooled.columns, "position")


def _mul_div_round(
    value: np.ndarray, numerator: np.ndarray, denominator: np.ndarray
) -> np.ndarray:
    """Round value * numerator / denominator to an integer, exactly even if the product overflows."""
    estimate = (value * (numerator / denominator)).astype(np.int64)
    return (
        estimate
        + (value * numerator - estimate * denominator + (denominator >> 1))
        // denominator
    )
