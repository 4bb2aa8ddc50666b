"""Test lexicon matching, text normalisation and the held-out accuracy of a learned lexicon."""

import math
import random
import re
import zlib

import pytest
from pyspark.sql.functions import expr

from ledgerlift.llm import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from ledgerlift.llm.queries import read_table, toxicity_scores, fit_training_lexicon
from ledgerlift.llm.toxicity import BASE_LEXICON
from tests.comparison import physical_plan
from tests.llm.corpus import make_documents, random_text, with_clashing_columns

LABEL_SCHEMA = "doc_id long, toxic int"


def collect_toxicity_scores(spark, texts, lexicon=BASE_LEXICON):
    scored_df = score_toxicity(make_documents(spark, texts, partitions=1), lexicon)
    return [row.toxicity for row in sorted(scored_df.collect())]


def test_scores_match_regex_reference(spark):
    lexicon = Lexicon(
        {"ab": 2.0, "ab c": 1.5, "cd*": 3.0}, exceptions=["x ab", "cde"], bias=-3
    )
    rng = random.Random(1)
    words = ["ab", "c", "cd", "cde", "cdef", "x", "xab", "abc"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(300)]

    def reference_score(text):
        patterns = {r"(?<!\bx )\bab\b": 2.0, r"\bab c\b": 1.5, r"\bcd(?!e\b)": 3.0}
        total = sum(
            weight * len(re.findall(pattern, text))
            for pattern, weight in patterns.items()
        )
        return 1 / (1 + math.exp(3 - 100 * total / (len(text.split()) + 100)))

    assert collect_toxicity_scores(spark, texts, lexicon) == pytest.approx(
        list(map(reference_score, texts))
    )


def test_normalises_obfuscated_terms(spark):
    # The insults in this file are synthetic test data; these are deliberately misspelled.
    obfuscated = [
        "loser",
        "LOSER!",
        "1o5er",
        "l0$3r",
        "lоsеr",
        "ｌｏｓｅｒ",
        "lo\u200bser",
        "𝐥𝐨𝐬𝐞𝐫",
    ]
    benign = [None, "", "closer", "empty the trash can", "jerk, chicken", "10000"]
    scores = collect_toxicity_scores(spark, obfuscated + benign)
    assert (
        len(set(scores[:8])) == len(set(scores[8:])) == 1
        and scores[0] > 10 * scores[-1]
    )
    assert collect_toxicity_scores(
        spark, ["455", "a55"], Lexicon({"ass": 9})
    ) == pytest.approx([0.02, 1], abs=0.01)


def test_score_uses_term_density_over_full_text(spark):
    filler = random_text(1, 100_000, "bcdfg")
    sparse_score, dense_score = collect_toxicity_scores(
        spark, [f"{filler} idiot moron", filler + " idiot moron" * 1000]
    )
    assert sparse_score < 0.1 and dense_score > 0.9


def test_learns_stem_from_labels(spark):
    rng = random.Random(2)
    texts = [random_text(seed, 60, "abcde") for seed in range(400)]
    for doc_id in range(0, 400, 8):
        texts[doc_id] += "".join(
            f" zork{random_text(rng.random(), 1)}" for _ in range(3)
        )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(300)] + [
        (5, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_clashing_columns(make_documents(spark, [*texts, None, (0, texts[0])]))
    lexicon = learn_lexicon(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=200
    )
    assert lexicon.weights.keys() - BASE_LEXICON.weights.keys() == {"zork*"}
    filtered_df = drop_toxic(docs, lexicon)
    assert filtered_df.dtypes == docs.dtypes and "Exchange" not in physical_plan(
        filtered_df
    )
    non_toxic_ids = [doc_id for doc_id in range(400) if doc_id % 8]
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*non_toxic_ids, 400]


def test_learns_cooccurring_terms_but_not_terms_unique_to_near_duplicates(spark):
    texts = [
        random_text(seed, 60, "abcde") + " zork quux fnord" * (seed < 30)
        for seed in range(300)
    ]
    texts += [
        f"{random_text('copied', 300, 'vwxyz')} {'zork ' * 9} {copy_id}"
        for copy_id in range(20)
    ]
    labels = [(doc_id, int("zork" in text)) for doc_id, text in enumerate(texts)]
    lexicon = learn_lexicon(
        make_documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert lexicon.weights.keys() - BASE_LEXICON.weights.keys() == {
        "zork",
        "quux",
        "fnord",
    }


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_falls_back_to_base_lexicon_when_a_class_is_missing(spark, labels):
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    assert (
        learn_lexicon(make_documents(spark, ["some text"]), labels_df) == BASE_LEXICON
    )


def test_handles_empty_input_and_empty_lexicon(spark):
    assert collect_toxicity_scores(spark, []) == []
    assert collect_toxicity_scores(spark, ["idiot"], Lexicon({}, bias=0)) == [0.5]


def test_held_out_accuracy(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    scored_rows = (
        toxicity_scores(spark, medium_dir).join(labels, "doc_id", "left").collect()
    )
    assert len(scored_rows) == read_table(spark, medium_dir, "documents").count()
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.toxic is not None
    ]
    assert sum(row.predicted == row.toxic for row in held_out_rows) >= 0.93 * len(
        held_out_rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs, labels = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_label = expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    lexicon = fit_training_lexicon(docs, labels)
    assert (
        fit_training_lexicon(docs, labels.withColumn("toxic", flipped_label)) == lexicon
    )
