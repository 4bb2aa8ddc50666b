"""Tests comparing packed sequences with the tokenizer and the schedule with an iterative reference."""

import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlift.errors import InvalidArgument
from ledgerlift.llm import assemble_sequences, pack_documents
from ledgerlift.llm.packing import DeficitRoundRobin
from ledgerlift.llm.queries import packed_documents, read_table
from ledgerlift.llm.tokens import _CachingEncoder
from tests.llm.corpus import make_documents, random_text, with_clashing_columns

# Characters that normalisation composes, decomposes, reorders or drops.
NORMALISATION_CHARS = (
    "  \t\nAe's\u0130\u0301\u0323\u0344\u0958\u1100\u1161\u11a8\u2000\u212b\x85\xa0"
)


def tokenizer_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def encode_texts(texts, name="word_bpe_49k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def assert_sequences_are_full(pieces, seq_len):
    total_tokens = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(total_tokens, seq_len)
        assert 0 < piece.length <= seq_len - piece.offset
        total_tokens += piece.length


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=6), st.integers(1, 40))
def test_closed_form_matches_iterative_deficit_round_robin(sizes, seq_len):
    schedule = DeficitRoundRobin(
        sizes, [Fraction(size, sum(sizes)) for size in sizes], seq_len
    )
    queues = np.arange(len(sizes))
    deficits = [Fraction(1, 2)] * len(sizes)
    served = [0] * len(sizes)
    num_sequences = 0
    while capacity := min(seq_len, sum(sizes) - sum(served)):
        for queue, size in enumerate(sizes):
            credit = deficits[queue] + Fraction(capacity * size, sum(sizes[queue:]))
            allocated, deficits[queue] = divmod(credit, 1)
            served[queue] += allocated
            capacity -= allocated
        num_sequences += 1
        assert (
            schedule.served(queues, np.full(len(sizes), num_sequences))[0].tolist()
            == served
        )
    assert served == sizes


def test_schedule_is_exact_for_tens_of_trillions_of_tokens():
    sizes = [20_000_000_000_003, 7_000_000_000_001, 900_000_000_007]
    schedule = DeficitRoundRobin(
        sizes, [Fraction(size, sum(sizes)) for size in sizes], 2048
    )
    for num_sequences in (1, 10**9 + 7, sum(sizes) // 2048):
        served = schedule.served(np.arange(3), np.full(3, num_sequences))[0].tolist()
        assert sum(served) == 2048 * num_sequences
        assert served[0] == round(Fraction(2048 * num_sequences * sizes[0], sum(sizes)))


@pytest.fixture(scope="module")
def word_encoder():
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    return _CachingEncoder(tokenizer_json, "<u2"), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(NORMALISATION_CHARS)),
        min_size=1,
    )
)
def test_caching_encoder_matches_tokenizer(word_encoder, texts):
    encoder, tokenizer = word_encoder
    ids, end_offsets = encoder.encode(pa.array(texts, pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_reconstruct_every_document(spark, name):
    texts = [
        None,
        "",
        " \n",
        "İstanbul ΟΔΟΣ e\u0301 \u0301x",
        "it's\x1c'a' b\x00c 12.5 😀",
    ]
    texts += ["a<|endoftext|>b <|startoftext|>", "x" * 5000, random_text(0, 30_000)]
    texts += [random_text(seed, 7 * seed) for seed in range(60)]
    rows = [(i, text, [None, "a", "b", "b"][i % 4]) for i, text in enumerate(texts)]
    pieces = pack_documents(
        make_documents(spark, rows), tokenizer_path(name), 1, 128
    ).collect()
    assert_sequences_are_full(pieces, 128)
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == dict(enumerate(encode_texts(texts, name)))
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)


def test_sequences_match_target_mixture_until_source_is_exhausted(spark, no_broadcast):
    rows = [(i, random_text(i, 40), ["code", "web", "web"][i % 3]) for i in range(300)]
    rows += [(1000 + i, random_text(i, 40), f"site{i}") for i in range(100)]

    def pack_and_collect(docs):
        return pack_documents(
            docs, tokenizer_path(), 1, 256, {"code": 0.6, "web": 0.3}
        ).collect()

    pieces = pack_and_collect(make_documents(spark, rows))
    assert sorted(
        pack_and_collect(make_documents(spark, rows[::-1]).repartition(5))
    ) == sorted(pieces)
    assert_sequences_are_full(pieces, 256)
    mixture = defaultdict(Counter)
    for piece in pieces:
        mixture[piece.sequence_id][piece.source[:3]] += piece.length
    last_code_sequence = max(
        sequence for sequence in mixture if mixture[sequence]["cod"]
    )
    for source, share in {"cod": 0.6, "web": 0.3, "sit": 0.1}.items():
        token_counts = np.array(
            [mixture[sequence][source] for sequence in range(last_code_sequence)]
        )
        assert np.abs(np.cumsum(token_counts - 256 * share)).max() < 2
    assert last_code_sequence > 50 and mixture[last_code_sequence + 1][
        "web"
    ] == pytest.approx(192, abs=1)


def test_sources_sharing_a_queue_are_interleaved_proportionally(spark, no_broadcast):
    small_sources = [None, *(f"site{i}" for i in range(99))]
    text = random_text(1, 10)
    rows = [
        (i, text, source)
        for i, source in enumerate(small_sources * 40 + ["web"] * 2000)
    ]
    pieces = pack_documents(make_documents(spark, rows), tokenizer_path(), 1).collect()
    assert_sequences_are_full(pieces, 2048)
    doc_counts = dict.fromkeys(small_sources, 0)
    max_imbalance = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.source != "web" and piece.start == 0:
            doc_counts[piece.source] += 1
            max_imbalance = max(
                max_imbalance, max(doc_counts.values()) - min(doc_counts.values())
            )
    assert set(doc_counts.values()) == {40}
    assert max_imbalance == 1


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [(1, "twice"), (1, "twice"), (None, "no id", None), (2, None, None)]
    docs = with_clashing_columns(make_documents(spark, rows))
    pieces = pack_documents(docs, tokenizer_path(), 1, 16, {"web": 1})
    [sequence] = assemble_sequences(pieces, 16, pad_id=7).collect()
    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    assert sorted(ids[: sequence.tokens]) == sorted(
        sum(encode_texts(row[1] for row in rows), [])
    )
    assert ids[sequence.tokens :] == [7] * (16 - sequence.tokens)
    assert len(sequence.piece_offsets) == 4
    assert pack_documents(make_documents(spark, []), tokenizer_path(), 1).count() == 0


@pytest.mark.parametrize("mixture", [{"a": 0.7, "b": 0.7}, {"a": 0}, {"a": -0.1}])
def test_rejects_invalid_mixtures(spark, mixture):
    with pytest.raises(InvalidArgument):
        pack_documents(make_documents(spark, []), tokenizer_path(), 1, mixture=mixture)


def test_corpus_checksums_match_tokenizer_output(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    tokens_by_doc = dict(zip(texts, encode_texts(texts.values())))
    pieces = packed_documents(spark, small_dir).collect()
    assert_sequences_are_full(pieces, 2048)
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        expected_ids = np.array(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
