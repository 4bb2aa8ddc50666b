"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page) ~ P(text | language) * P(declared | language) * P(language | host)

The first factor is a character trigram model. The other two are estimated over all pages, using
each page's text-only prediction as a soft vote. Priors are smoothed hierarchically: host towards
domain, domain towards top-level domain (TLD), and TLD towards the corpus distribution and the main
language of the TLD's country.
"""

import html
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
    zip_with,
)

from ledgerlift.errors import InvalidArgument
from ledgerlift.llm.arrays import hash_ngrams
from ledgerlift.llm.folding import SPACE, Alphabet, NormalisedTexts
from ledgerlift.llm.frames import require_positive
from ledgerlift.llm.workers import (
    Batches,
    rebatch_by_bytes,
    decode_utf8,
    map_batches,
    columns_to_numpy,
    encode_utf8,
)
from ledgerlift.operators.skew import join_dimension
from ledgerlift.sources.scratch import materialize
from ledgerlift.sources.shipping import ship_library

UNDETERMINED = "und"

# Maps each language to the TLDs of countries where it is the main language.
_COUNTRY_TLDS = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
# Prior assumptions: the fraction of pages under a country TLD that use its main language, and the
# fraction of pages that declare their language correctly.
_COUNTRY_TLD_CONFIDENCE = 0.7
_MARKUP_CONFIDENCE = 0.6

_ALPHABET = Alphabet(
    lambda character: character.lower() if character.isalpha() else " "
)
_NGRAM_SIZE = 3
_BUCKET_BITS = 16
_PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed character trigrams for each language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: list[str]) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language.

        Every letter appears in three trigrams, so each trigram is weighted by one third.
        """
        text_idx, bucket = _hash_trigrams(texts)
        sums = [
            np.bincount(text_idx, row[bucket], len(texts))
            for row in self.log_probabilities
        ]
        return np.column_stack(sums) / _NGRAM_SIZE


def train_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Train a trigram model on the full `text` of each document, labelled by `lang`.

    Rows with a null `lang` are skipped, and null texts add no counts. Without labelled rows the
    only language is `und`. To bound the model size, more than `max_languages` distinct labels
    raise `InvalidArgument`.
    """
    spark = docs.sparkSession
    ship_library(spark)
    labelled = docs.select("lang", encode_utf8().alias("text")).filter(
        col("lang").isNotNull()
    )
    label_rows = labelled.select("lang").distinct().limit(max_languages + 1).collect()
    if len(label_rows) > max_languages:
        raise InvalidArgument(
            f"more than max_languages = {max_languages} languages are labelled"
        )
    languages = sorted(row.lang for row in label_rows) or [UNDETERMINED]
    num_cells = len(languages) << _BUCKET_BITS

    def count_trigrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in rebatch_by_bytes()(batches):
            text_idx, bucket = _hash_trigrams(decode_utf8(batch["text"]))
            np.add.at(
                counts,
                (batch["language"].to_numpy() << _BUCKET_BITS)[text_idx] + bucket,
                1,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    indexed = labelled.select(
        (_language_index(languages, col("lang")) - 1).alias("language"), "text"
    )
    by_cell = indexed.mapInArrow(count_trigrams, "cell long, count long").groupBy(
        "cell"
    )
    cell, total = columns_to_numpy(
        by_cell.agg(F.sum("count").alias("count")).toArrow(), "cell", "count"
    )
    counts = (
        np.bincount(cell, total, num_cells).reshape(len(languages), -1) + _PSEUDO_COUNT
    )
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(probabilities).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: LanguageModel, smoothing: float = 5.0
) -> DataFrame:
    """Return each row's `page_id`, most likely `language` and posterior probability `confidence`.

    `text_language`, `declared_language` and `host` report the underlying signals. `smoothing` is
    the weight of each prior, in pages, relative to the counts one level below it. Each page is
    excluded from its own host prior.

    A page without visible letters, such as one with null `html`, is classified from markup and URL
    alone and does not vote. A page without a usable `url` gets the corpus prior. Ties go to the
    language that sorts first. Duplicate rows each vote and each get a result. Columns other than
    `page_id`, `url` and `html` are ignored.
    """
    require_positive(smoothing=smoothing)
    languages = model.languages
    signals = materialize(_extract_page_signals(pages, model))
    signals = signals.withColumn(
        "declared", _language_index(languages, col("declared_language"))
    )
    corpus_prior, markup_probs = _compute_corpus_statistics(
        signals, len(languages), smoothing
    )
    host_priors = materialize(
        _compute_host_priors(signals, languages, corpus_prior, smoothing)
    )

    prior = _smoothed_shares_excluding("host_", "", col("domain_prior"), smoothing)
    prior = coalesce(prior, lit(corpus_prior.tolist()))
    markup_lookup = pages.sparkSession.createDataFrame(
        pa.table(
            {"declared": range(len(markup_probs)), "markup": markup_probs.tolist()}
        )
    )
    metadata_scores = zip_with(
        prior, "markup", lambda p_host, p_markup: log(p_host * p_markup)
    )
    scored = (
        join_dimension(signals, host_priors, "host", "left")
        .join(broadcast(markup_lookup), "declared")
        .withColumn(
            "scores", zip_with("log_likelihoods", metadata_scores, lambda a, b: a + b)
        )
        .withColumn("best", array_max("scores"))
    )

    def get_top_language(scores_col: str) -> Column:
        return lit(languages)[array_position(scores_col, array_max(scores_col)) - 1]

    normaliser = aggregate(
        "scores", lit(0.0), lambda acc, x: acc + exp(x - col("best"))
    )
    return scored.select(
        "page_id",
        get_top_language("scores").alias("language"),
        (1 / normaliser).alias("confidence"),
        when(col("pages") > 0, get_top_language("log_likelihoods")).alias(
            "text_language"
        ),
        "declared_language",
        "host",
    )


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of the trigram centred on each letter."""
    normalised = NormalisedTexts(texts, _ALPHABET)
    is_letter = normalised.codes[1:-1] != SPACE
    text_idx = np.repeat(np.arange(len(texts)), np.diff(normalised.bounds))[:-1]
    buckets = hash_ngrams(normalised.codes, _NGRAM_SIZE) >> (64 - _BUCKET_BITS)
    return text_idx[is_letter], buckets.view(np.int64)[is_letter]


def _language_index(languages: list[str], language: Column) -> Column:
    """Return the 1-based index of `language` in `languages`, or 0 if it is not listed."""
    return coalesce(array_position(lit(languages), language), lit(0))


def _extract_page_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract each page's host, declared language and text log-likelihoods.

    For a page with text, the `pages` column is 1 and `votes` sums to 1. Otherwise both are zero.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Iterator[list]:
        scores = broadcast_model.value.log_likelihoods(
            list(map(html.unescape, decode_utf8(batch["text"])))
        )
        has_text = scores.any(axis=1).astype(float)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        votes = exp_scores * (has_text / exp_scores.sum(axis=1))[:, None]
        yield [*batch.columns[:3], has_text, list(votes), list(scores)]

    def extract_match(column: str, pattern: str) -> Column:
        return nullif(lower(regexp_extract(column, pattern, 1)), lit(""))

    # Code, comments and navigation are often in a different language from the main content.
    boilerplate = (
        r"<(script|style|nav|footer|aside)[\s>].*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
    )
    parsed = pages.select(
        col("page_id").cast("long"),
        extract_match(
            "url", r"^\s*(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
        ).alias("host"),
        extract_match(
            "html", r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
        ),
        encode_utf8(
            regexp_replace("html", rf"(?is){boilerplate}|<[^<>]*>|&#\d{{9,}}", " ")
        ).alias("text"),
    )
    schema = (
        "page_id long, host string, declared_language string, "
        "pages double, votes array<double>, log_likelihoods array<double>"
    )
    return map_batches(
        parsed.toDF("page_id", "host", "declared", "text"),
        score_batch,
        schema,
        rebatch_by_bytes(),
    )


def _aggregate_votes(
    df: DataFrame, key: str, num_languages: int, prefix: str = ""
) -> DataFrame:
    """Sum `{prefix}pages` and `{prefix}votes` by `key` into `{key}_pages` and `{key}_votes`."""
    vote_sums = [F.sum(col(f"{prefix}votes")[i]) for i in range(num_languages)]
    return df.groupBy(key).agg(
        F.sum(f"{prefix}pages").alias(f"{key}_pages"),
        array(*vote_sums).alias(f"{key}_votes"),
    )


def _compute_corpus_statistics(
    signals: DataFrame, num_languages: int, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(language) and P(declared | language).

    Rows of the latter are indexed by the `_language_index` of the declared language.
    """
    votes = np.zeros((num_languages + 1, num_languages))
    for row in _aggregate_votes(signals, "declared", num_languages).collect():
        votes[row.declared] = row.declared_votes
    markup_prior = np.full_like(votes, (1 - _MARKUP_CONFIDENCE) / num_languages)
    np.fill_diagonal(markup_prior[1:], _MARKUP_CONFIDENCE)
    votes += smoothing * markup_prior
    return votes.sum(axis=0) / votes.sum(), votes / votes.sum(axis=0)


def _compute_host_priors(
    signals: DataFrame, languages: list[str], corpus_prior: np.ndarray, smoothing: float
) -> DataFrame:
    """Return each host's page and vote totals and a `domain_prior` estimated from other hosts."""
    domain_pattern = (
        r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)|[^.]+)$"
    )
    tld = substring_index("domain", ".", -1)
    hosts = materialize(
        _aggregate_votes(signals.filter("host IS NOT NULL"), "host", len(languages))
    )
    hosts = hosts.withColumn("domain", regexp_extract("host", domain_pattern, 1))
    domains = _aggregate_votes(hosts, "domain", len(languages), "host_").withColumn(
        "suffix", tld
    )
    tlds = _aggregate_votes(
        hosts.withColumn("suffix", tld), "suffix", len(languages), "host_"
    )

    country_prior = lit(corpus_prior.tolist())
    for i, language in enumerate(languages):
        if language in _COUNTRY_TLDS:
            mixture = (
                1 - _COUNTRY_TLD_CONFIDENCE
            ) * corpus_prior + _COUNTRY_TLD_CONFIDENCE * np.eye(len(corpus_prior))[i]
            is_country_tld = col("suffix").isin(*_COUNTRY_TLDS[language])
            country_prior = when(is_country_tld, lit(mixture.tolist())).otherwise(
                country_prior
            )
    domains = join_dimension(domains, tlds, "suffix").withColumn(
        "suffix_prior",
        _smoothed_shares_excluding("suffix_", "domain_", country_prior, smoothing),
    )
    prior = _smoothed_shares_excluding(
        "domain_", "host_", col("suffix_prior"), smoothing
    )
    return join_dimension(hosts, materialize(domains), "domain").select(
        "host", "host_pages", "host_votes", prior.alias("domain_prior")
    )


def _smoothed_shares_excluding(
    parent: str, child: str, prior: Column, smoothing: float
) -> Column:
    """Return a parent group's language distribution excluding one child, smoothed towards `prior`.

    `parent` and `child` are the prefixes of the respective `votes` and `pages` columns.
    """
    votes = zip_with(
        f"{parent}votes", f"{child}votes", lambda a, b: greatest(a - b, lit(0.0))
    )
    num_pages = col(f"{parent}pages") - col(f"{child}pages")
    return zip_with(
        votes, prior, lambda v, p: (v + smoothing * p) / (num_pages + smoothing)
    )
