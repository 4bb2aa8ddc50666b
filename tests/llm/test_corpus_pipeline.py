"""End-to-end tests for the five-stage corpus pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from ledgerlift.sources.scratch import materialize
from tests.llm.corpus import make_documents, random_text, with_clashing_columns
from tests.llm.test_packing import assert_sequences_are_full, encode_texts

BENCHMARK_ITEM = random_text("item", 30)


def write_source_dir(spark, source_dir, rows):
    tables = {
        "documents": with_clashing_columns(make_documents(spark, rows)),
        "labels": spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(source_dir / f"{name}.parquet"))
    return str(source_dir)


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_applies_each_stage_and_preserves_clean_documents(
    spark, tmp_path, setting, threshold
):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    clean_text = random_text(0, 200)
    long_text = random_text(1, 40_000)
    # The insults and the password are synthetic test data.
    rows = [
        (0, clean_text),
        (1, "you stupid 1d10t"),
        (2, clean_text.upper()),
        (3, f"{random_text(3, 50)} {BENCHMARK_ITEM}"),
    ]
    rows += [
        (4, "my password=made-up-for-this-test ok"),
        (5, None, None),
        (6, ""),
        (7, long_text),
    ]
    rows += [(7, long_text), (None, "a text without an id")]
    source_dir = write_source_dir(spark, tmp_path, rows)

    docs = input_docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    expected_ids_by_stage = [
        [0, 2, 3, 4, 5, 6, 7, 7],
        [0, 3, 4, 5, 7],
        [0, 4, 5, 7],
        [0, 4, 5, 7],
    ]
    for (_, stage), ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs = materialize(stage(spark, docs, source_dir))
        assert docs.dtypes == input_docs.dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == [*ids, None]
    redacted = "my password=[REDACTED] ok"
    assert docs.filter("doc_id = 4").select("text", "n_chars").first() == (
        redacted,
        len(redacted),
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, source_dir).collect()
    ids = np.concatenate([np.frombuffer(piece.ids, "<u4") for piece in pieces])
    assert sorted(ids) == sorted(
        sum(encode_texts(row.text for row in docs.collect()), [])
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source_dir(spark, tmp_path, [])).count() == 0
    )


def test_packs_most_documents_into_full_sequences(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    num_docs = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert_sequences_are_full(pieces, 2048)
    assert 0.7 * num_docs < len({piece.doc_id for piece in pieces}) < 0.95 * num_docs
