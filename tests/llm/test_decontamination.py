"""Tests for benchmark leak detection against a brute-force edit-distance reference."""

import random
import re

import numpy as np
import pytest

from ledgerlift.errors import InvalidArgument
from ledgerlift.llm import LeakRule, drop_contaminated, find_leaks
from ledgerlift.llm.queries import benchmark_leaks, read_table
from tests.llm.corpus import make_documents, random_text, with_clashing_columns


def make_benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def normalise_text(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between `passage` and any substring of `text`."""
    code_points = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, char in enumerate(passage, 1):
        row = np.append(
            i, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "a", "b" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize(
    ("rule", "letters"),
    [(LeakRule(), "abcdefgh"), (LeakRule(30, 0.2, q=3, min_chars=12), "abc")],
)
def test_leaks_match_brute_force_alignment(spark, rule, letters):
    rng = random.Random(5)
    items = [
        random_text(seed, num_words, letters)
        for seed, num_words in enumerate([4, 7, 12, 16, 25])
    ]
    texts = [
        random_text(f"a{seed}", rng.choice([0, 9]), letters)
        + apply_random_edits(rng.choice(items), rng.randrange(16), rng)
        + random_text(f"b{seed}", rng.choice([0, 9]), letters)
        for seed in range(90)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            distances = [
                (substring_edit_distance(passage, normalise_text(text)), len(passage))
                for passage in rule.passages(item)
            ]
            within_budget = [
                distance
                for distance, length in distances
                if distance <= rule.edit_budget(length)
            ]
            if within_budget:
                expected[doc_id, item_id] = (len(within_budget), min(within_budget))

    leaks = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, items), rule, 12
    ).collect()
    assert {row[:2]: (row.passages, row.edits) for row in leaks} == expected
    assert 20 < len({doc_id for doc_id, _ in expected}) < len(texts)


def test_detects_and_locates_eighty_character_excerpts(spark):
    item = random_text(1, 60)
    excerpts = [item[start : start + 82].strip() for start in range(0, 280, 3)]
    texts = [f"😀  ¡ {excerpt.upper().replace(' ', ', ')} !" for excerpt in excerpts]
    leaks = sorted(
        find_leaks(
            make_documents(spark, texts), make_benchmark(spark, [item])
        ).collect()
    )
    for row, text in zip(leaks, texts, strict=True):
        assert len(normalise_text(text[row.start : row.end])) >= 70


def test_full_edit_budget_applies_to_every_excerpt(spark):
    item = random_text(6, 110)
    rng = random.Random(6)
    texts = []
    # Synthetic excerpts with eight substitutions. Digit padding preserves leading and trailing spaces.
    for start in range(len(item) - 79):
        edit_positions = rng.sample(range(1, 79), 8)
        excerpt = "".join(
            "0" if pos in edit_positions else item[start + pos] for pos in range(80)
        )
        texts.append(f"1{excerpt}1")
    leaks = sorted(
        find_leaks(
            make_documents(spark, texts), make_benchmark(spark, [item])
        ).collect()
    )
    assert len(leaks) == len(texts)
    for row in leaks[::60]:
        distances = [
            substring_edit_distance(item[pos : pos + 80], texts[row.doc_id])
            for pos in range(len(texts))
        ]
        assert (row.passages, row.edits) == (
            sum(distance <= 8 for distance in distances),
            min(distances),
        )


def test_does_not_match_across_document_boundaries(spark):
    item = random_text(2, 40)[:80]
    docs = make_documents(spark, [item[:40], item[40:]], partitions=1)
    assert find_leaks(docs, make_benchmark(spark, [item])).count() == 0


def test_handles_edge_case_rows_and_clashing_columns(spark, no_broadcast):
    item = random_text(3, 20)
    clean_text = random_text(4, 30)
    long_text = f"{random_text(5, 150_000)} {item}"
    rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, clean_text),
        (4, clean_text),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [*rows, (5, long_text), (6, "ab " * 40_000)])
    )
    items = with_clashing_columns(
        make_benchmark(spark, [item, item, None, "", clean_text[:9], "ab " * 50])
    )
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in clean_docs.collect()) == [2, 3, 4, 4]


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(
            make_documents(spark, []), make_benchmark(spark, [random_text(1, 20)])
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            make_documents(spark, [random_text(1, 20)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_rule_incompatible_with_qgram_lemma():
    with pytest.raises(InvalidArgument):
        LeakRule(q=30)


def test_reports_all_verbatim_leaks_in_corpus(spark, medium_dir):
    docs, items = (
        read_table(spark, medium_dir, t).collect() for t in ("documents", "benchmark")
    )
    verbatim = {
        (doc[0], item[0]) for doc in docs for item in items if item.text in doc.text
    }
    leaks = {row[:2] for row in benchmark_leaks(spark, medium_dir).collect()}
    assert verbatim and verbatim <= leaks and len(leaks) <= 1.1 * len(verbatim)
