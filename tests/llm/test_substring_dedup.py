"""Test compact windows against Cartesian trees, and substring deduplication against brute force."""

import random
import re
from collections import defaultdict
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlift.llm import RepeatRule, find_repeats, remove_repeats, shingle_holders
from ledgerlift.llm.arrays import splitmix64_mix
from ledgerlift.llm.compact_windows import (
    Shingles,
    compute_band_signatures,
    build_compact_windows,
    compute_novel_minhashes,
)
from ledgerlift.llm.prefix_filter import probes
from ledgerlift.llm.queries import read_table, repeated_passages
from ledgerlift.sources.scratch import materialize
from tests.llm.corpus import make_documents, random_text, with_clashing_columns


def passages(text, size):
    """Yield each sliding window of `size` words with its start and end character offsets."""
    words = list(re.finditer(r"\S+", text.lower()))
    for first, last in zip(range(len(words)), range(size - 1, len(words))):
        content = tuple(word[0] for word in words[first : last + 1])
        yield content, words[first].start(), words[last].end()


def jaccard(a, b, size):
    a, b = (
        {words[i : i + size] for i in range(len(words) - size + 1)} for words in (a, b)
    )
    return len(a & b) / len(a | b)


def assert_exact_repeats_are_covered(repeats, texts, size):
    spans_by_doc = defaultdict(list)
    first_doc_by_passage = {}
    for row in repeats:
        spans_by_doc[row.doc_id].append(row)
    for doc_id, text in sorted(texts.items()):
        for content, start, end in passages(text, size):
            if first_doc_by_passage.setdefault(content, doc_id) < doc_id:
                assert any(
                    row.start <= start and end <= row.end
                    for row in spans_by_doc[doc_id]
                )


@settings(deadline=None, database=None)
@given(st.permutations(range(40)), st.integers(0, 40), st.integers(1, 12))
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(
    values, boundary, width
):
    def reference_windows(low, high):
        if high - low < width:
            return []
        centre = min(range(low, high), key=values.__getitem__)
        return [
            *reference_windows(low, centre),
            (low, centre, high),
            *reference_windows(centre + 1, high),
        ]

    hashes = np.array(values, np.uint64) << 32
    windows = build_compact_windows(
        hashes, np.array([0, boundary]), np.array([boundary, 40]), width
    )
    assert list(zip(*windows)) == reference_windows(0, boundary) + reference_windows(
        boundary, 40
    )


def test_passages_share_signature_iff_minhashes_match():
    shingles = Shingles(
        [random_text(1, 90), "", random_text(1, 60), "la " * 700, "too short"], 2
    )
    width = 9
    min_hashes, covered = defaultdict(set), []
    for signature, first, last in zip(
        *compute_band_signatures(shingles, width, range(2))
    ):
        for start in range(first, last - width + 2):
            passage = shingles.hashes[start : start + width]
            min_hashes[signature].add(
                (splitmix64_mix(passage).min(), splitmix64_mix(passage + 1).min())
            )
            covered.append(start)
    starts = [
        range(low, end - width + 1) for low, end in zip(shingles.bounds, shingles.ends)
    ]
    assert covered == [start for text_starts in starts for start in text_starts]
    assert len(set.union(*min_hashes.values())) == len(min_hashes)
    assert all(len(values) == 1 for values in min_hashes.values())


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 31)), st.sets(st.integers(0, 39)))
def test_novel_minhashes_use_only_novel_shingles_of_each_passage(
    starts, novel_positions
):
    shingles = Shingles([random_text(3, 41)], 2)
    width = 9
    expected = defaultdict(set)
    for start in starts:
        for hashes in (splitmix64_mix(shingles.hashes + seed) for seed in range(3)):
            if candidates := novel_positions.intersection(range(start, start + width)):
                expected[min(candidates, key=hashes.__getitem__)].add(start)
    sorted_starts = np.array(sorted(starts), np.int64)
    novel_mask = np.isin(range(40), list(novel_positions))
    actual = list(
        zip(
            *compute_novel_minhashes(
                shingles, sorted_starts, novel_mask, width, range(3)
            )
        )
    )
    assert {centre for centre, _, _ in actual} == expected.keys()
    for centre, first, last in actual:
        expected[centre] -= set(range(first, last - width + 2))
    assert not any(expected.values())


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_repeats_agree_with_brute_force(spark, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(2)
    rule = RepeatRule(min_words=20, shingle_words=2)
    phrases = [random_text(seed, rng.randint(3, 16)) for seed in range(9)] + [
        "la " * 14
    ]
    texts = {
        doc_id: " ".join(
            rng.choice([*phrases, random_text((doc_id + 1) * 100, 2)]) for _ in range(7)
        )
        for doc_id in range(60)
    }
    repeats = find_repeats(make_documents(spark, list(texts.items())), rule).collect()
    assert_exact_repeats_are_covered(repeats, texts, 20)
    assert repeats
    for row in repeats:
        duplicate_passages = [
            words for words, *_ in passages(texts[row.doc_id][row.start : row.end], 20)
        ]
        source_passages = [
            words for words, *_ in passages(texts[row.source_doc_id], 20)
        ]
        assert row.source_doc_id < row.doc_id and row.similarity >= 0.8
        assert (
            max(jaccard(a, b, 2) for a in duplicate_passages for b in source_passages)
            >= 0.8
        )


def test_detects_near_duplicates_and_ignores_short_matches(spark):
    texts = []
    for seed in range(100):
        words = random_text(seed, 90).split()
        edited = [*words[:45], "changed", *words[46:]]
        for variant, passage in enumerate([words, edited, words[:48]]):
            prefix = random_text(f"a{seed}-{variant}", 70)
            suffix = random_text(f"b{seed}-{variant}", 70)
            texts.append(" ".join([prefix, *passage, suffix]))
    pairs = {row[:2] for row in find_repeats(make_documents(spark, texts)).collect()}
    assert (
        pairs <= {(3 * seed + 1, 3 * seed) for seed in range(100)} and len(pairs) >= 98
    )


def test_dissimilar_first_document_does_not_mask_later_near_duplicates(spark):
    """The first document in each triple shares most of the passage, and so most of its MinHashes."""
    texts = []
    for seed in range(200):
        words = random_text(seed, 50).split()
        dissimilar = [*words[:44], *random_text(f"other{seed}", 6).split()]
        texts += map(
            " ".join, [dissimilar, words, [*words[:20], "changed", *words[21:]]]
        )
    pairs = {row[:2] for row in find_repeats(make_documents(spark, texts)).collect()}
    assert (
        pairs <= {(3 * seed + 2, 3 * seed + 1) for seed in range(200)}
        and len(pairs) >= 180
    )


def test_many_dissimilar_documents_do_not_mask_near_duplicates(spark):
    """Each variant changes only two words, so all the passage's shingles occur in many documents."""
    rng, rule, texts, expected = random.Random(7), RepeatRule(), [], set()

    def get_band_signatures(text):
        shingles = Shingles([text], rule.shingle_words)
        return {
            compute_band_signatures(shingles, rule.width, range(i, i + 2))[0][0]
            for i in (0, 2, 4)
        }

    for seed in range(40):
        words, variants = random_text(seed, 50).split(), []
        for variant_id in range(60):
            dissimilar = list(words)
            for position in (rng.randrange(4, 22), rng.randrange(27, 46)):
                dissimilar[position] = f"other{variant_id}"
            variants.append(tuple(dissimilar))
        variants += [tuple(words), (*words[:24], "changed", *words[25:])]
        for i, passage in enumerate(variants):
            similar = [
                source for source in variants[:i] if jaccard(passage, source, 5) >= 0.8
            ]
            if any(
                get_band_signatures(" ".join(passage))
                & get_band_signatures(" ".join(source))
                for source in similar
            ):
                expected.add(len(texts) + i)
        texts += map(" ".join, variants)
    pairs = {row[:2] for row in find_repeats(make_documents(spark, texts)).collect()}
    assert pairs <= {(62 * seed + 61, 62 * seed + 60) for seed in range(40)}
    assert len(expected) > 35 and not expected - {doc_id for doc_id, _ in pairs}


def test_near_duplicates_after_dissimilar_documents_avoid_quadratic_output(spark):
    rng, texts = random.Random(7), []
    for seed in range(10):
        words = random_text(seed, 50).split()
        for variant_id in range(60):
            edit_positions = rng.randrange(4, 22), rng.randrange(27, 46)
            texts.append(
                [
                    f"x{variant_id}" if i in edit_positions else word
                    for i, word in enumerate(words)
                ]
            )
        texts += [[*words[:24], f"copy{copy_id}", *words[25:]] for copy_id in range(30)]
    repeats = find_repeats(make_documents(spark, list(map(" ".join, texts)))).collect()
    assert all(row.doc_id % 90 > row.source_doc_id % 90 >= 60 for row in repeats)
    assert (
        len({row.doc_id for row in repeats}) >= 0.95 * 290 and len(repeats) <= 2 * 290
    )


def test_postings_are_ranked_by_document_across_blocks(spark):
    docs = make_documents(spark, [f"all all of{i % 70} own{i}" for i in range(2500)])
    excerpts_df = docs.selectExpr(
        *(
            "doc_id",
            "explode(array(0L, 1L, 2L)) AS tile",
            "0 AS origin",
            "BINARY(text) AS text",
        ),
        "CAST(array() AS array<struct<start: long, end: long>>) AS spans",
    )
    blocks_df = materialize(shingle_holders.assign_blocks(excerpts_df))
    read_excerpts = partial(
        shingle_holders.Excerpts, shingle_words=1, width=4, similarity=0.5
    )
    cumulative_counts_df = materialize(
        shingle_holders.compute_cumulative_counts(blocks_df, read_excerpts, 5)
    )
    postings_df = materialize(
        shingle_holders.build_ranked_postings(
            blocks_df, cumulative_counts_df, read_excerpts, 5
        )
    )
    common_hash, rare_hash = Shingles(["all of3"], 1).hashes.view(np.int64).tolist()
    doc_ids_by_signature = {
        common_hash: range(2500),
        ~common_hash: range(2500),
        rare_hash: range(3, 2500, 70),
    }
    probes_df = spark.createDataFrame(
        [(key,) for key in doc_ids_by_signature], "signature long"
    )
    assert sorted(
        map(
            tuple,
            shingle_holders.look_up_postings(probes_df, postings_df, 1, 5).collect(),
        )
    ) == sorted(
        (key, doc_id, tile)
        for key, ids in doc_ids_by_signature.items()
        for doc_id in ids[:-1][16:1024]
        for tile in range(3)
    )


def test_emits_no_probes_when_match_would_be_too_short():
    """A match across the gap needs a source with repeated shingles, and no candidate has any."""
    prior_counts = np.array([0] * 5 + [900] * 41 + [0] * 6 + [900] * 41)
    hashes = np.arange(len(prior_counts))
    zeros = np.zeros_like(prior_counts)
    assert list(probes(hashes, prior_counts, zeros, 46, 0.8, repetitive=prior_counts))
    assert not list(probes(hashes, prior_counts, zeros, 46, 0.8, repetitive=zeros))


@settings(deadline=None, database=None, max_examples=500)
@given(
    *[st.lists(st.integers(0, 7), min_size=8, max_size=8)] * 2,
    st.permutations(range(1, 9)),
)
def test_prefix_filter_probes_match_every_similar_passage(query, candidate, counts):
    candidate = {query[0], *candidate[1:-1], query[-1]}
    hashes = np.array(query)
    prior_counts = np.array(counts)[query]
    [(_, _, rarest_indices, extra_indices)] = probes(
        hashes, prior_counts, np.zeros(8, int), 8, 0.6
    )
    if len(candidate & set(query)) / len(candidate | set(query)) >= 0.6:
        assert candidate & {
            *hashes[rarest_indices],
            *(hashes[extra_indices] if len(candidate) < 8 else []),
        }


def test_chained_edits_match_previous_version(spark, no_broadcast):
    texts = []
    for seed in range(200):
        words = random_text(seed, 50).split()
        texts.append(" ".join(words))
        for position in (15, 35):
            words[position] = "changed"
            texts.append(" ".join(words))
    pairs = {row[:2] for row in find_repeats(make_documents(spark, texts)).collect()}
    assert pairs <= {(doc_id, doc_id - 1) for doc_id in range(600) if doc_id % 3}
    assert sum(doc_id % 3 == 2 for doc_id, _ in pairs) >= 180


def test_common_passage_is_kept_only_in_first_document(spark, no_broadcast):
    shared = random_text("shared", 51)
    texts = [f"é😀 before{doc_id} {shared} after{doc_id}" for doc_id in range(1200)]
    cleaned = [
        row.text
        for row in sorted(remove_repeats(make_documents(spark, texts)).collect())
    ]
    assert cleaned == [texts[0], *(text.replace(shared, "") for text in texts[1:])]


def test_handles_nulls_duplicates_and_column_collisions(spark):
    text = random_text(1, 60)
    long_text = random_text(2, 60_000)
    rows = [
        (1, text),
        (1, text),
        (2, text.upper()),
        (2, text.upper()),
        (None, text),
        (3, None),
    ]
    rows += [
        (4, ""),
        (5, long_text),
        (6, f"{long_text} end"),
        (7, "la " * 5000),
        (8, "la " * 49),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    result = remove_repeats(docs)
    expected = [(key, {2: "", 6: " end"}.get(key, text)) for key, text in rows]
    assert result.dtypes == docs.dtypes
    assert sorted((row[:2] for row in result.collect()), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).count() == 0


def test_covers_all_exact_repeats_in_corpus(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    assert_exact_repeats_are_covered(
        repeated_passages(spark, medium_dir).collect(), texts, 50
    )
