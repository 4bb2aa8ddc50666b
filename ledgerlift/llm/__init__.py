"""Operators that turn raw documents and web pages into training data for language models."""

from ledgerlift.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from ledgerlift.llm.embedding_dedup import link_embeddings
from ledgerlift.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from ledgerlift.llm.packing import assemble_sequences, pack_documents
from ledgerlift.llm.secret_scan import (
    SecretLedger,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from ledgerlift.llm.sharding import assign_shards, shard_moves, with_shard, write_shards
from ledgerlift.llm.simhash import drop_near_duplicates, simhash_groups
from ledgerlift.llm.substring_dedup import RepeatRule, find_repeats, remove_repeats
from ledgerlift.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from ledgerlift.llm.warc import capture_index, read_warc, write_warc

__all__ = [
    "LanguageModel",
    "LeakRule",
    "Lexicon",
    "RepeatRule",
    "SecretLedger",
    "SecretRule",
    "assemble_sequences",
    "assign_shards",
    "capture_index",
    "drop_contaminated",
    "drop_near_duplicates",
    "drop_toxic",
    "find_leaks",
    "find_repeats",
    "identify_languages",
    "learn_lexicon",
    "link_embeddings",
    "pack_documents",
    "read_warc",
    "redact_secrets",
    "remove_repeats",
    "scan_secrets",
    "score_toxicity",
    "shard_moves",
    "simhash_groups",
    "train_language_model",
    "with_shard",
    "write_shards",
    "write_warc",
]
