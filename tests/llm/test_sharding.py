"""Test jump consistent hashing, slot assignment and shard writing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ledgerlift.llm import assign_shards, shard_moves, with_shard, write_shards
from ledgerlift.llm.queries import document_shards
from ledgerlift.llm.sharding import jump_hash
from tests.llm.corpus import make_documents, with_clashing_columns


def assert_contiguous_positions(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_jump_hash_matches_scalar_reference(keys, num_shards):
    def scalar_jump_hash(key):
        shard, next_shard = -1, 0
        while next_shard < num_shards:
            shard = next_shard
            key = (key * 2862933555777941757 + 1) % 2**64
            next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
        return shard

    assert jump_hash(np.array(keys, np.uint64), num_shards).tolist() == list(
        map(scalar_jump_hash, keys)
    )


def test_shards_are_balanced_and_resharding_moves_minimal_rows(spark):
    ids_df = spark.range(48_000).toDF("doc_id")
    sizes = Counter(row.shard for row in with_shard(ids_df, 24).collect())
    assert sorted(sizes) == list(range(24)) and all(
        1800 < size < 2200 for size in sizes.values()
    )
    moves = shard_moves(ids_df, 24, 30).collect()
    assert {row.new_shard for row in moves} == set(range(24, 30))
    assert abs(len(moves) / 48_000 - 6 / 30) < 0.01


def test_shard_depends_only_on_key_value(spark):
    long_key_rows = with_shard(spark.range(200).toDF("doc_id"), 24).collect()
    int_key_df = spark.range(100, numPartitions=3).select(
        col("id").cast("int").alias("doc_id")
    )
    assert with_shard(int_key_df, 24).collect() == long_key_rows[:100]


def test_sizes_checksums_and_slots(spark, tmp_path):
    texts = [None, "", "é😀", "x" * 2_000_000, *["same"] * 200]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(document_shards(spark, str(tmp_path)).collect())
    assert_contiguous_positions(actual)
    for row, text in zip(actual, texts, strict=True):
        content = (text or "").encode()
        assert row[1:4] == (len(content) + 8, zlib.crc32(content), "key")
        assert row.grown_shard in (row.shard, 24)


def test_handles_nulls_duplicates_and_column_collisions(spark):
    docs = make_documents(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, "c")]
    )
    docs = with_clashing_columns(docs)
    result = assign_shards(
        docs.withColumns({"shard": lit("old"), "slot": lit("old")}), 5
    )
    rows = result.collect()
    assert result.dtypes == [*docs.dtypes, ("shard", "int"), ("slot", "bigint")]
    assert len(rows) == 5 and len({(row.doc_id, row.shard) for row in rows}) == 2
    assert_contiguous_positions(rows)
    assert assign_shards(make_documents(spark, []), 5).count() == 0


def test_writes_rows_to_assigned_shards(spark, tmp_path):
    docs = make_documents(spark, ["text"] * 100)
    write_shards(docs, tmp_path / "shards", 4)
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(written) == sorted(with_shard(docs, 4).collect())
