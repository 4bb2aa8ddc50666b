"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from ledgerlift.llm import drop_near_duplicates, simhash_groups
from ledgerlift.llm.queries import near_duplicate_groups, read_table
from ledgerlift.llm.simhash import Pigeonring, compute_simhash, fingerprint_components
from tests.llm.corpus import (
    make_documents,
    random_text,
    smallest_reachable,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(fingerprints, distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= distance, 1)
    ).tolist()


@settings(deadline=None, database=None)
@given(st.text("aAbÉé😀 \t\n\x0b\x1c\xa0", max_size=40))
@example("la " * 70_000)
def test_fingerprint_matches_reference(text):
    assert compute_simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("segments", [3, 6])
def test_pigeonring_links_all_pairs_within_hamming_distance_two(segments):
    flip_masks = [1 << a | 1 << b for a, b in combinations(range(64), 2)] + [
        1 << a for a in range(64)
    ]
    originals = np.random.default_rng(0).integers(0, 2**64, len(flip_masks), np.uint64)
    fingerprints = np.concatenate(
        [originals, originals ^ np.array(flip_masks, np.uint64)]
    ).view(np.int64)
    ring, linked = Pigeonring(2, segments), set()
    for probe, mask in enumerate(ring.key_masks):
        for nodes, _ in ring.links(
            np.full(len(fingerprints), probe),
            fingerprints[np.argsort(fingerprints & mask)],
        ):
            linked.update(nodes.tolist())
    assert len(linked) == len(flip_masks)


@pytest.mark.parametrize(("distance", "segments"), [(0, 1), (2, 6), (3, 5)])
def test_connected_components_of_dense_and_chained_fingerprints(
    spark, distance, segments
):
    rng = random.Random(distance)
    fingerprints = {2**63 + rng.getrandbits(20) for _ in range(1500)}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(30):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    edges = [
        (signed[a], signed[b])
        for a, b in pairs_within_hamming_distance(list(fingerprints), distance)
    ]
    fingerprints_df = spark.createDataFrame(list(zip(signed)), "fingerprint long")
    actual = dict(fingerprint_components(fingerprints_df, distance, segments).collect())
    assert {value: actual.get(value, value) for value in signed} == smallest_reachable(
        signed, edges
    )


def test_corpus_groups_match_brute_force(spark, medium_dir, no_broadcast):
    docs = sorted(read_table(spark, medium_dir, "documents").collect())
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    roots = smallest_reachable(
        range(len(docs)), pairs_within_hamming_distance(fingerprints, 2)
    )
    expected = [
        (doc[0], f"{fingerprints[i]:016x}", docs[roots[i]][0])
        for i, doc in enumerate(docs)
    ]
    assert sorted(near_duplicate_groups(spark, medium_dir).collect()) == expected


def test_handles_nulls_duplicates_and_column_collisions(spark):
    text = random_text(1, 50)
    long_text = random_text(2, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (4, text.upper()),
        (None, text),
    ]
    rows += [
        (5, long_text),
        (6, f"{long_text} more"),
        (None, "alone"),
        (4, "another text"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    groups = simhash_groups(docs).select("doc_id", "component_id").collect()
    expected = [
        *zip(
            [1, 2, 3, 4, 4, 4, None, 5, 6, None, 4],
            [1, 1, 1, 4, 4, 4, 4, 5, 5, None, 4],
        )
    ]
    assert sorted(map(tuple, groups), key=str) == sorted(expected, key=str)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        4,
        4,
        5,
        None,
    ]


def test_handles_empty_input(spark):
    assert simhash_groups(make_documents(spark, [])).count() == 0
