"""Tests for text normalisation, batching, offsets and connected components."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, lit, spark_partition_id

from ledgerlift.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_to_stars,
)
from ledgerlift.llm.folding import Alphabet, NormalisedTexts
from ledgerlift.llm.frames import bounded_sample, replace_spans, with_offsets
from ledgerlift.llm.workers import rebatch_by_group
from tests.llm.corpus import smallest_reachable

ALPHABET = Alphabet(lambda char: {"-": "", ".": " "}.get(char, char.lower()))


@settings(deadline=None, database=None)
@given(st.lists(st.text("aBé😀 .-", max_size=12), max_size=5))
def test_normalised_texts_map_back_to_original_offsets(texts):
    normalised = NormalisedTexts(texts, ALPHABET)
    expected = [
        " ".join(text.lower().replace("-", "").replace(".", " ").split())
        for text in texts
    ]
    assert normalised.strings() == expected
    positions = np.flatnonzero(normalised.codes != ord(" "))
    for pos, text_index, original_pos in zip(
        positions, normalised.text_of(positions), normalised.original(positions)
    ):
        assert texts[text_index][original_pos].lower() == chr(normalised.codes[pos])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 4), min_size=1), st.integers(1, 5))
def test_groups_are_not_split_across_batches(keys, batch_size):
    table = pa.table({"key": sorted(keys)})
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group("key")(table.to_batches(batch_size))
    ]
    assert sum(batches, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20)), max_size=30))
def test_star_contraction_maps_nodes_to_component_minimum(edges):
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = contract_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(*actual)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_finds_components_of_chains_and_hub_across_tasks(spark, no_broadcast):
    shuffled = random.Random(1).sample(range(1000, 1150), 150)
    edges = [*zip(range(100), range(1, 101)), *zip(shuffled, shuffled[1:])]
    edges += [(5000, spoke) for spoke in range(4900, 5300) if spoke != 5000]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    actual = connected_components(edges_df, links_per_task=100).collect()
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_offsets_are_contiguous_and_independent_of_partitioning(spark, setting):
    df = spark.range(3000).selectExpr(
        "id", "least(id % 7, 2) AS kind", "id % 5 + 1 AS weight"
    )
    baseline = sorted(with_offsets(df, "kind", ["id"], col("weight"), "at").collect())
    next_offset = defaultdict(int)
    for row in sorted(baseline, key=lambda row: row.at):
        assert row.at == next_offset[row.kind]
        next_offset[row.kind] += row.weight
    setting("spark.sql.shuffle.partitions", "37")
    assert (
        sorted(with_offsets(df, "kind", ["id"], col("weight"), "at").collect())
        == baseline
    )


def test_offsets_for_single_group_avoid_partition_skew(spark, fixed_partitions):
    df = spark.range(20_000).withColumn("kind", col("id") * 0)
    offsets_df = with_offsets(df, "kind", ["id"], lit(1), "at")
    partition_counts = (
        offsets_df.groupBy(spark_partition_id())
        .agg(count("at").alias("rows"))
        .collect()
    )
    assert max(row.rows for row in partition_counts) < 1500


def test_sample_is_bounded_and_deterministic(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, 40, "id").collect()
    assert (
        len(sample) == 40
        and sample == bounded_sample(df.repartition(5), 40, "id").collect()
    )


@pytest.mark.parametrize(
    ("spans", "expected"),
    [
        ([(1, 3)], "a#defgh"),
        ([(0, 8)], "#"),
        ([(4, 6), (0, 1), (3, 5), (4, 5)], "#😀c#gh"),
        ([(1, 2), (2, 3), (7, 8)], "a#defg#"),
        ([], "a😀cdefgh"),
        (None, "a😀cdefgh"),
    ],
)
def test_replaces_spans(spark, spans, expected):
    schema = "text string, spans array<struct<start: long, end: long>>"
    df = spark.createDataFrame([("a😀cdefgh", spans)], schema)
    assert (
        df.select(replace_spans(col("text"), col("spans"), "#")).first()[0] == expected
    )


def test_replaces_many_spans_in_long_text(spark):
    text = "aé😀\n\r" * 1_000_000
    bounds = sorted(random.Random(0).sample(range(len(text)), 20_000))
    schema = "text string, spans array<struct<start: long, end: long>>"
    df = spark.createDataFrame([(text, list(zip(bounds[::2], bounds[1::2])))], schema)
    expected_segments = [
        text[start:end] for start, end in zip([0, *bounds[1::2]], [*bounds[::2], None])
    ]
    [replaced] = df.select(replace_spans(col("text"), col("spans"), "#")).first()
    assert replaced.split("#") == expected_segments
