"""Queries that run each corpus operator with production settings on full source tables."""

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ledgerlift.llm.decontamination import find_leaks
from ledgerlift.llm.embedding_dedup import link_embeddings
from ledgerlift.llm.language import identify_languages, train_language_model
from ledgerlift.llm.packing import pack_documents
from ledgerlift.llm.secret_scan import SECRET_RULES, SecretLedger, scan_secrets
from ledgerlift.llm.sharding import assign_shards, with_shard
from ledgerlift.llm.simhash import simhash_groups
from ledgerlift.llm.substring_dedup import find_repeats
from ledgerlift.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from ledgerlift.llm.warc import capture_index, read_warc, write_warc
from ledgerlift.llm.workers import encode_utf8
from ledgerlift.operators.sizing import estimate_input_bytes, input_file_count
from ledgerlift.sources.scratch import resolve_work_dir
from ledgerlift.sources.storage import join

_BASE_KINDS = ("assign", "access", "hex")
_TOKENIZER_FILE = "word_bpe_49k.json"
_EOS_TOKEN_ID = 1
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_BYTES_PER_TASK = 2**20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `source_dir`.

    Text processing is expensive, so tables too small for Spark to split are repartitioned to use
    the idle cores.
    """
    df = spark.read.parquet(join(source_dir, f"{name}.parquet"))
    size_bytes = estimate_input_bytes(df)
    num_splits = max(input_file_count(df), size_bytes // _ROW_GROUP_BYTES)
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return df.repartition(num_tasks) if num_tasks > 2 * num_splits else df


def document_secrets(
    spark: SparkSession, source_dir: str, ledger: str | None = None
) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of base kinds.

    Spans of base kinds cover the full match, so an assignment's span starts at the variable name.
    Pass the `ledger` directory of an earlier run to scan only texts that are new since then.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    docs = read_table(spark, source_dir, "documents")
    rules = [
        replace(rule, span_group=0) if rule.kind == "assign" else rule
        for rule in SECRET_RULES
    ]
    return scan_secrets(docs, SecretLedger(spark, ledger, rules)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ],
        sha2(format_spans(filter_by_kind(*_BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find which documents contain passages from which benchmark items, and at what positions."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find spans of 50 or more words that exactly or nearly duplicate an earlier document."""
    return find_repeats(read_table(spark, source_dir, "documents"))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label, at a cosine threshold of 0.98."""
    return link_embeddings(read_table(spark, source_dir, "embeddings"))


def document_shards(
    spark: SparkSession, source_dir: str, shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after adding one more shard."""
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (length(encode_utf8()).cast("long") + 8).alias("size"),
        crc32(encode_utf8()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return with_shard(assign_shards(docs, shards), shards + 1, name="grown_shard")


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on all labelled documents."""
    model = train_language_model(read_table(spark, source_dir, "documents"))
    return identify_languages(read_table(spark, source_dir, "pages"), model)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document chunk's position in packed sequences that preserve the source mix."""
    return training_pieces(read_table(spark, source_dir, "documents")).drop("ids")


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and add a checksum of each chunk's token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    return pack_documents(docs, str(tokenizer_path), _EOS_TOKEN_ID).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "source", "ids"),
    )


def archived_pages(
    spark: SparkSession, source_dir: str, archives: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to the new directory `archives`, then read and index them."""
    archive_dir = resolve_work_dir(spark, archives)
    write_warc(read_table(spark, source_dir, "pages"), archive_dir)
    return capture_index(read_warc(spark, archive_dir)).drop("file", "start", "end")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group at Hamming distance 2."""
    groups = simhash_groups(read_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the 20% holdout labels."""
    docs = read_table(spark, source_dir, "documents")
    lexicon = fit_training_lexicon(docs, read_table(spark, source_dir, "labels"))
    return score_toxicity(docs.select("doc_id", "text"), lexicon).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def fit_training_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Fit a lexicon on the labels that are not held out."""
    return learn_lexicon(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


QUERIES = (
    document_secrets,
    benchmark_leaks,
    repeated_passages,
    embedding_duplicates,
    document_shards,
    page_languages,
    packed_documents,
    archived_pages,
    near_duplicate_groups,
    toxicity_scores,
)
