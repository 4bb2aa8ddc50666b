"""Tests for language identification signals (URL, markup and text) and held-out accuracy."""

import pytest
from pyspark.sql.functions import col

from ledgerlift.errors import InvalidArgument
from ledgerlift.llm import identify_languages, train_language_model
from ledgerlift.llm.queries import page_languages, read_table
from tests.llm.corpus import make_documents, random_text, with_clashing_columns

# Two synthetic languages with disjoint alphabets.
LETTERS_BY_LANGUAGE = {"de": "abcdefgä", "fr": "nopqrsté"}
PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(seed, 300, LETTERS_BY_LANGUAGE[lang]))
        for lang in LETTERS_BY_LANGUAGE
        for seed in range(5)
    ]
    rows += [(None, "unlabelled"), ("de", None), ("fr", "")]
    return train_language_model(spark.createDataFrame(rows, "lang string, text string"))


def make_html_page(lang=None, declared=None, words=30):
    attribute = f' lang="{declared}"' if declared else ""
    body = random_text(9, words, LETTERS_BY_LANGUAGE[lang]) if lang else "404"
    return f"<html{attribute}><body>{body}</body></html>"


def collect_identified_languages(spark, model, pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    pages_df = with_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    return sorted(identify_languages(pages_df, model).collect())


def test_url_prior_falls_back_through_domain_hierarchy(spark, model, no_broadcast):
    expected = {
        "https://blog.a.com/x": "fr",
        "http://user@NEW.A.com:8080/": "de",
        "https://new.com": "de",
        "https://new.org": "fr",
        "https://new.b.co.uk": "de",
        "https://new.co.uk": "fr",
        "https://new.de": "de",
        "https://new.fr": "fr",
    }
    context_pages = [("https://www.a.com/", make_html_page("de"))] * 60 + [
        ("https://blog.a.com/", make_html_page("fr"))
    ] * 15
    context_pages += [("https://b.org/", make_html_page("fr"))] * 30 + [
        ("https://b.co.uk/", make_html_page("de"))
    ] * 10
    context_pages += [("https://c.co.uk/", make_html_page("fr"))] * 30
    predictions = collect_identified_languages(
        spark, model, [(url, make_html_page()) for url in expected] + context_pages
    )
    assert [row.language for row in predictions[: len(expected)]] == list(
        expected.values()
    )
    assert all(row.text_language is None for row in predictions[: len(expected)])


def test_text_takes_precedence_with_markup_as_fallback(spark, model):
    correctly_declared = [
        (None, make_html_page(lang, declared=lang)) for lang in LETTERS_BY_LANGUAGE
    ] * 20
    misleading_html = f"<script>{random_text(1, 99, LETTERS_BY_LANGUAGE['de'])}</script><nav-bar>{make_html_page('fr', 'de')}"
    misleading_html += f"<!-- {make_html_page('de')}"
    test_pages = [
        (None, make_html_page(declared="FR-ca")),
        (None, make_html_page(declared="de")),
        ("http://x.de", misleading_html),
    ]
    predictions = collect_identified_languages(
        spark, model, test_pages + correctly_declared
    )[:3]
    assert [(row.language, row.declared_language) for row in predictions] == [
        ("fr", "fr"),
        ("de", "de"),
        ("fr", "de"),
    ]


def test_discounts_language_declared_by_all_pages(spark, model):
    pages = [
        (None, make_html_page(lang, declared="de")) for lang in ("de", "fr", "fr")
    ] * 40
    [prediction, *_] = collect_identified_languages(
        spark, model, [(None, make_html_page(declared="de")), *pages]
    )
    assert prediction.language == "fr" and prediction.confidence == pytest.approx(
        2 / 3, abs=0.03
    )


def test_handles_edge_case_rows(spark, model):
    malformed_pages = [
        (None, None),
        ("", ""),
        ("no address", "<" * 50_000),
        ("http://", "&#" + "9" * 5000),
    ]
    long_pages = [
        ("http://localhost", make_html_page(lang, words=100_000))
        for lang in LETTERS_BY_LANGUAGE
    ]
    predictions = collect_identified_languages(
        spark, model, malformed_pages + long_pages + long_pages
    )
    assert [row.language for row in predictions[4:]] == ["de", "fr", "de", "fr"]
    assert all(
        row.confidence == pytest.approx(0.5) and row.host is None
        for row in predictions[:4]
    )
    assert (
        collect_identified_languages(spark, model, [(None, None)])[0].language == "de"
    )


def test_handles_empty_inputs(spark, model):
    assert collect_identified_languages(spark, model, []) == []
    empty_model = train_language_model(make_documents(spark, []))
    assert collect_identified_languages(
        spark, empty_model, [("http://a.de", make_html_page("de"))]
    )[0][1:3] == ("und", 1.0)


def test_rejects_too_many_languages(spark, small_dir):
    with pytest.raises(InvalidArgument):
        train_language_model(read_table(spark, small_dir, "documents"), max_languages=3)


def test_text_only_held_out_accuracy(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    is_held_out = col("doc_id") % 4 == 0
    test_docs = docs.filter(is_held_out).collect()
    trained_model = train_language_model(docs.filter(~is_held_out))
    predictions = collect_identified_languages(
        spark, trained_model, [(None, doc.text) for doc in test_docs]
    )
    assert sum(
        row.language == doc.lang for row, doc in zip(predictions, test_docs)
    ) >= 0.98 * len(test_docs)


def test_most_corpus_predictions_match_declared_language(spark, medium_dir):
    predictions = page_languages(spark, medium_dir).collect()
    assert len(predictions) == read_table(spark, medium_dir, "pages").count()
    assert sum(
        row.language == row.declared_language for row in predictions
    ) >= 0.97 * len(predictions)
