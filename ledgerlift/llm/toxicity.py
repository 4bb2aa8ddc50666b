"""Toxicity scoring with a weighted lexicon, matched against normalised text by Aho-Corasick.

A text's score is sigmoid(bias + 100 * W / (words + 100)), where W sums the weights of the terms
matched outside exception phrases. Adding 100 to the word count smooths the score, so that a single
match does not dominate a short text.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    sqrt,
    xxhash64,
)

from ledgerlift.llm.arrays import hash_ngrams, find_runs
from ledgerlift.llm.folding import SPACE, Alphabet, NormalisedTexts
from ledgerlift.llm.frames import bounded_sample, require_positive
from ledgerlift.llm.workers import (
    rebatch_by_bytes,
    slice_by_bytes,
    decode_utf8,
    map_batches,
    columns_to_numpy,
    encode_utf8,
)
from ledgerlift.sources.scratch import ScratchCopy
from ledgerlift.sources.shipping import ship_library

# Maps each letter to the digits, symbols, and Cyrillic and Greek letters substituted for it.
# "1" can stand for either "i" or "l", so both letters are normalised to "i".
_HOMOGLYPHS = {
    "a": "4@аАαΑ",
    "b": "8вВβΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "3еЕεΕ",
    "g": "9",
    "h": "нНһΗ",
    "i": "1lіІιΙıӏ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

_PIVOT_WORDS = 100
_STEM_LENGTHS = range(3, 11)
_MIN_TOXIC_EXAMPLES = 3
_MIN_ODDS_RATIO = 2
_MINHASH_SHINGLE_BYTES = 32
_WEIGHT_GRID = np.array([0, 1, 2, 3, 4, 6, 8, 11], float)
_SCALE_GRID = np.array([1, 1.5, 2, 3, 4])
_BIAS_GRID = np.arange(-7, -0.9, 0.25)
# Regularisation: the log-likelihood gain required per new term and per unit of weight change.
_TERM_PENALTY = 7.0
_WEIGHT_PENALTY = 0.4
# Terms with high precision and a statistically significant toxic count get an initial weight.
_PREDICTIVE_TERM_MIN_PRECISION = 0.9
_PREDICTIVE_TERM_MAX_P_VALUE = 1e-7
_PREDICTIVE_TERM_WEIGHT = 6.0


def _normalise_character(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    normalised = unicodedata.normalize("NFKC", character)
    normalised = normalised if len(normalised) == 1 else character
    normalised = _HOMOGLYPH_TO_LETTER.get(normalised) or _HOMOGLYPH_TO_LETTER.get(
        normalised.lower(), normalised.lower()
    )
    return normalised if unicodedata.category(normalised[0])[0] in "LMN" else " "


_ALPHABET = Alphabet(_normalise_character)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems. A stem ends in `*` and matches the start of a word.

    A match is ignored if it lies within one of the `exceptions`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Common English insults, and harmless phrases that contain them.
BASE_LEXICON = Lexicon(
    {
        **dict.fromkeys(
            ["asshole*", "bastard*", "bitch*", "fuck*", "kill yourself"], 8.0
        ),
        **dict.fromkeys(["cretin*", "idiot*", "imbecile*", "moron*", "scum*"], 6.0),
        **dict.fromkeys(["dumb", "jerk", "loser*", "shut up", "stupid*", "trash"], 4.0),
    },
    exceptions=(
        "bastard sword",
        "dumb terminal",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can*",
    ),
)


class _LexiconMatcher:
    """Matches a lexicon's terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        entries = [*terms, *exceptions]
        patterns = [_entry_to_pattern(entry) for entry in entries]
        self._terms = len(terms)
        self._lengths = np.array([len(pattern) for pattern in patterns], np.int64)
        self._automaton = ahocorasick.Automaton()
        for index, pattern in enumerate(patterns):
            if pattern.strip():
                self._automaton.add_word(pattern, index)
        self._automaton.make_automaton()

    def rates(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's text index, term index and logit contribution per unit of weight."""
        texts = [unicodedata.normalize("NFC", text) for text in texts]
        normalised = NormalisedTexts(texts, _ALPHABET)
        matches = (
            self._automaton.iter(normalised.string()) if len(self._automaton) else ()
        )
        last, entry_indices = np.fromiter(matches, np.dtype((np.int64, 2))).T
        first = last - self._lengths[entry_indices] + 2
        text_indices = normalised.text_of(first)
        is_within_text = last < normalised.bounds[text_indices + 1]

        is_exception = is_within_text & (entry_indices >= self._terms)
        exception_ends = np.zeros(len(normalised.codes), np.int32)
        np.maximum.at(exception_ends, first[is_exception], last[is_exception])
        hits = np.flatnonzero(
            is_within_text & (np.maximum.accumulate(exception_ends)[first] < last)
        )

        # Require a letter in the original text, so that plain numbers do not match as homoglyphs.
        spans = zip(
            text_indices[hits],
            normalised.original(first[hits]),
            normalised.original(last[hits]),
        )
        hits = hits[
            [any(map(str.isalpha, texts[row][a : b + 1])) for row, a, b in spans]
        ]
        word_counts = np.diff(
            np.searchsorted(
                np.flatnonzero(normalised.codes == SPACE), normalised.bounds
            )
        )
        return (
            text_indices[hits],
            entry_indices[hits],
            _PIVOT_WORDS / (word_counts[text_indices[hits]] + _PIVOT_WORDS),
        )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = BASE_LEXICON) -> DataFrame:
    """Add or replace the `toxicity` column, a score from 0 to 1, without a shuffle.

    The score depends only on the full `text`. Case, homoglyphs, digits used as letters and
    invisible characters are normalised first. Null and empty texts are scored on the bias alone,
    and duplicate rows are each scored.
    """
    return docs.withColumn("toxicity", _toxicity_score(docs.sparkSession, lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = BASE_LEXICON, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that `score_toxicity` scores below `threshold`, with all their columns."""
    return docs.filter(_toxicity_score(docs.sparkSession, lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = BASE_LEXICON,
    max_examples: int = 20_000,
    max_candidates: int = 2_000,
) -> Lexicon:
    """Refit the weights of `base` and add words and stems that predict the `toxic` label.

    Trains on a sample of at most `max_examples` labels and considers the `max_candidates` terms
    most overrepresented in toxic examples. Together these limits bound the data collected to the
    driver. Null labels, null ids and labels without a matching document are ignored. Exact
    duplicates and most near duplicates with the same label count as one example. Returns `base`
    unless both classes are present.
    """
    require_positive(max_examples=max_examples, max_candidates=max_candidates)
    known = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sample = broadcast(bounded_sample(known, max_examples, "doc_id"))
    labelled = docs.select("doc_id", encode_utf8().alias("text")).join(sample, "doc_id")
    examples = (
        map_batches(
            labelled,
            _with_minhash,
            "toxic boolean, text binary, family long",
            rebatch_by_bytes(),
        )
        .groupBy(xxhash64("family", "toxic").alias("example"), "toxic")
        .agg(F.max("text").alias("text"))
    )
    with ScratchCopy(examples, share=avg(col("toxic").cast("int"))) as stored:
        if stored.metrics["share"] in (None, 0, 1):
            return base
        candidates = _candidates(stored.rows, stored.metrics["share"], max_candidates)
        base_patterns = set(map(_entry_to_pattern, [*base.weights, *base.exceptions]))
        terms = [
            *base.weights,
            *(
                term
                for term in candidates
                if _entry_to_pattern(term) not in base_patterns
            ),
        ]
        rates = _compute_term_rates(
            stored.rows, _LexiconMatcher(terms, base.exceptions)
        ).toArrow()
        example_labels = (
            stored.rows.select("example", "toxic").toArrow().sort_by("example")
        )

    known = _add_predictive_terms(
        base.weights,
        [term for term, is_predictive in candidates.items() if is_predictive],
    )
    prior = np.array([known.get(term, 0.0) for term in terms])
    rates = rates.sort_by([("term", "ascending"), ("example", "ascending")])
    weights, bias = _fit_logistic_regression(rates, example_labels, prior, base.bias)
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight
    }
    return Lexicon(nonzero_weights, base.exceptions, bias)


def _entry_to_pattern(entry: str) -> str:
    [normalised] = NormalisedTexts(
        [unicodedata.normalize("NFC", entry)], _ALPHABET
    ).strings()
    return f" {normalised}" if entry.endswith("*") else f" {normalised} "


def _toxicity_score(spark: SparkSession, lexicon: Lexicon) -> Column:
    ship_library(spark)
    matcher = _LexiconMatcher(list(lexicon.weights), lexicon.exceptions)
    weights = np.array(list(lexicon.weights.values()), float)
    bias = lexicon.bias

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = np.full(len(texts), bias, float)
        for chunk in slice_by_bytes(texts):
            text_indices, term_indices, rates = matcher.rates(decode_utf8(texts[chunk]))
            np.add.at(logits[chunk], text_indices, weights[term_indices] * rates)
        return pa.array(np.exp(-np.logaddexp(0, -logits)))

    return score(encode_utf8())


def _with_minhash(batch: pa.RecordBatch) -> Iterator[list]:
    """Add a MinHash for grouping near duplicates, which would otherwise inflate term counts."""
    padded = (text.ljust(_MINHASH_SHINGLE_BYTES) for text in batch["text"].to_pylist())
    texts = (np.frombuffer(text, np.uint8) for text in padded)
    minhashes = [
        hash_ngrams(text, _MINHASH_SHINGLE_BYTES).view(np.int64).min() for text in texts
    ]
    yield [batch["toxic"], batch["text"], minhashes]


def _candidates(
    examples: DataFrame, toxic_fraction: float, max_candidates: int
) -> dict[str, bool]:
    """Rank words and stems by overrepresentation in toxic examples and flag the predictive ones."""

    def extract_terms(batch: pa.RecordBatch) -> Iterator[list]:
        texts = [
            unicodedata.normalize("NFC", text) for text in decode_utf8(batch["text"])
        ]
        normalised = NormalisedTexts(texts, _ALPHABET).strings()
        yield [
            batch["toxic"],
            [_generate_candidate_terms(set(text.split())) for text in normalised],
        ]

    example_terms = map_batches(
        examples,
        extract_terms,
        "toxic boolean, terms array<string>",
        rebatch_by_bytes(),
    )
    counts = example_terms.select("toxic", explode("terms").alias("term")).groupBy(
        "term"
    )
    counts = counts.agg(count_if("toxic").alias("toxic"), count("*").alias("all"))
    excess = (col("toxic") - toxic_fraction * col("all")) / sqrt(col("all") + 2)
    expected_toxic_count = (
        (col("all") - col("toxic")) * toxic_fraction / (1 - toxic_fraction)
    )
    min_toxic_count = greatest(
        _MIN_ODDS_RATIO * expected_toxic_count, lit(_MIN_TOXIC_EXAMPLES)
    )
    ranked = counts.filter(col("toxic") >= min_toxic_count).orderBy(
        excess.desc(), col("term").endswith("*"), F.length("term").desc(), "term"
    )
    return {
        term: toxic_count >= _PREDICTIVE_TERM_MIN_PRECISION * total_count
        and toxic_fraction**toxic_count < _PREDICTIVE_TERM_MAX_P_VALUE
        for term, toxic_count, total_count in ranked.limit(max_candidates).collect()
    }


def _add_predictive_terms(
    weights: Mapping[str, float], terms: list[str]
) -> dict[str, float]:
    """Add an initial weight for each term whose pattern does not overlap an earlier term's.

    The fit alone would miss a term whose examples all happen to contain other terms too.
    """
    weights, patterns = dict(weights), list(map(_entry_to_pattern, weights))
    for term, pattern in zip(terms, map(_entry_to_pattern, terms)):
        if not any(
            pattern.startswith(other) or other.startswith(pattern) for other in patterns
        ):
            weights[term] = _PREDICTIVE_TERM_WEIGHT
            patterns.append(pattern)
    return weights


def _generate_candidate_terms(words: set[str]) -> list[str]:
    stems = {
        word[:length]
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return [*words, *(f"{stem}*" for stem in stems)]


def _compute_term_rates(examples: DataFrame, matcher: _LexiconMatcher) -> DataFrame:
    def match_terms(batch: pa.RecordBatch) -> Iterator[list]:
        text_indices, term_indices, rates = matcher.rates(decode_utf8(batch["text"]))
        yield [batch["example"].take(text_indices), term_indices, rates]

    matches = map_batches(
        examples,
        match_terms,
        "example long, term long, rate double",
        rebatch_by_bytes(),
    )
    return matches.groupBy("example", "term").agg(F.sum("rate").alias("rate"))


def _fit_logistic_regression(
    rates: pa.Table, labels: pa.Table, prior: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Fit term weights and bias by coordinate descent.

    New terms and deviations from the `prior` weights are penalised.
    """
    examples, is_toxic = columns_to_numpy(labels, "example", "toxic")
    matched_examples, terms, rate = columns_to_numpy(rates, "example", "term", "rate")
    matched_examples = np.searchsorted(examples, matched_examples)
    sign = np.where(is_toxic, -1.0, 1.0)
    weights = prior.copy()
    weighted_sums = np.zeros(len(examples))
    np.add.at(weighted_sums, matched_examples, prior[terms] * rate)

    def log_loss(rows: np.ndarray | slice, deltas: np.ndarray) -> np.ndarray:
        return np.logaddexp(
            0, sign[rows, None] * (weighted_sums[rows, None] + deltas)
        ).sum(axis=0)

    for _ in range(5):
        for start, end in zip(*find_runs(terms)):
            term, rows = terms[start], matched_examples[start:end]
            deltas = np.outer(rate[start:end], _WEIGHT_GRID - weights[term])
            penalty = _WEIGHT_PENALTY * abs(_WEIGHT_GRID - prior[term])
            penalty += _TERM_PENALTY * (_WEIGHT_GRID > 0) * (prior[term] == 0)
            best_index = np.argmin(log_loss(rows, deltas + bias) + penalty)
            weights[term] = _WEIGHT_GRID[best_index]
            weighted_sums[rows] += deltas[:, best_index]
        bias = float(_BIAS_GRID[np.argmin(log_loss(slice(None), _BIAS_GRID))])

    # Scaling all weights together can reduce the penalised loss when raising any single one does not.
    losses = log_loss(slice(None), np.outer(weighted_sums, _SCALE_GRID - 1) + bias)
    return (
        weights * _SCALE_GRID[np.argmin(losses + _TERM_PENALTY * (_SCALE_GRID - 1))],
        bias,
    )
