"""Encode whole documents as token ids using a `tokenizers` file."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlift.errors import InvalidArgument
from ledgerlift.llm.workers import (
    rebatch_by_bytes,
    slice_by_bytes,
    decode_utf8,
    map_batches,
    encode_utf8,
)

_TEXT_BYTES_PER_BATCH = 8 * 2**20
_ENCODED_BYTES_PER_CALL = 16 * 2**10
_CACHE_BYTES = 96 * 2**20
# Tokenizers that preserve or mark whitespace encode this differently whole than word by word.
_PROBE_TEXT = (
    " It's  two\twords,\n\nthen 12 more.\r\n\x0b\x0c e\u0301 \u0301 <|endoftext|> end "
)


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when words are encoded independently."""

    def __init__(self, definition: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lists = pa.list_(pa.from_numpy_dtype(np.dtype(id_type)))
        text_ids, *ids_per_word = self._encode(
            pa.array([_PROBE_TEXT, *_PROBE_TEXT.split()], pa.binary())
        ).to_pylist()
        self._by_words = text_ids == [
            token_id for ids in ids_per_word for token_id in ids
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text's ids."""
        if not self._by_words:
            ids = self._encode(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()[1:]
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        dict_encoded = words.values.view(pa.binary()).dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, *self._encode_words(words.take(misses))])
        self._words, self._ids = (
            pa.concat_arrays([self._words, words.take(misses)]),
            ids,
        )
        return ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], self._lists)

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        """Encode words as joined text and use the offsets to map tokens back to their words.

        This is cheaper than encoding each word as a separate text.
        """
        for chunk in slice_by_bytes(words, _ENCODED_BYTES_PER_CALL):
            chunk_words = decode_utf8(words[chunk])
            encoding = self._tokenizer.encode(
                " ".join(chunk_words), add_special_tokens=False
            )
            word_starts = np.cumsum([0, *map(len, chunk_words)]) + np.arange(
                len(chunk_words) + 1
            )
            list_offsets = np.searchsorted(
                [start for start, _ in encoding.offsets], word_starts
            )
            yield pa.ListArray.from_arrays(
                list_offsets, pa.array(encoding.ids, self._lists.value_type)
            )

    def _encode(self, texts: pa.Array) -> pa.Array:
        encoded_chunks = [pa.array([], self._lists)]
        for chunk in slice_by_bytes(texts, _ENCODED_BYTES_PER_CALL):
            chunk_texts = decode_utf8(texts[chunk])
            encodings = self._tokenizer.encode_batch_fast(
                chunk_texts, add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._lists)
            )
        return pa.concat_arrays(encoded_chunks)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, id_type: str) -> _CachingEncoder:
    """Return the encoder shared by all tasks in a Python worker.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingEncoder(definition, id_type)


def tokenize(df: DataFrame, tokenizer_file: str, end_id: int) -> tuple[DataFrame, str]:
    """Replace `text` with its token `ids`, terminated by `end_id`, and their count, `tokens`.

    `ids` holds the raw bytes of a NumPy array. Its dtype, the narrowest that fits, is returned
    with the DataFrame. The tokenizer file is read on the driver and broadcast, so executors do not
    need access to it.
    """
    if not 0 <= end_id < 2**32:
        raise InvalidArgument(f"end_id must be an unsigned 32-bit number, got {end_id}")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = "<u2" if max_id < 2**16 else "<u4"
    broadcast_definition = df.sparkSession.sparkContext.broadcast(definition)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[list]:
        ids, end_offsets = _get_encoder(broadcast_definition.value, id_type).encode(
            batch["text"]
        )
        # Arrow would otherwise retain the hash tables' memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        token_counts = np.diff(end_offsets, prepend=0) + 1
        ids_per_doc = np.split(
            np.insert(ids, end_offsets, end_id).astype(id_type),
            np.cumsum(token_counts)[:-1],
        )
        yield [
            *batch.drop_columns("text").columns,
            token_counts,
            [token_ids.tobytes() for token_ids in ids_per_doc],
        ]

    schema = f"{df.drop('text').schema.toNullable().toDDL()}, tokens long, ids binary"
    texts = df.withColumn("text", encode_utf8())
    return (
        map_batches(
            texts, encode_batch, schema, rebatch_by_bytes(limit=_TEXT_BYTES_PER_BATCH)
        ),
        id_type,
    )
