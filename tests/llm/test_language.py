"""Tests for language identification. The pages and URLs built here are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from leadledger.llm import queries
from leadledger.llm.descent import softmax
from leadledger.llm.language import LanguageModel, identify_languages
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_dicts, create_df, tuples

PAGES_SCHEMA = "page_id long, url string, html string"
SENTENCES = {
    "de": "Der schnelle braune Fuchs springt über den faulen Hund und läuft nach Hause.",
    "en": "The quick brown fox jumps over the lazy dog and then runs away to its home.",
    "fr": "Le renard brun rapide saute par-dessus le chien paresseux et rentre chez lui.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SENTENCES.items(), (None, "x"), ("xx", None)]
    return LanguageModel.train(create_df(spark, "lang string, text string", rows))


def make_html_page(body="", declared=None):
    return (
        f"<html lang='{declared}'><p>{body}</p></html>"
        if declared
        else f"<p>{body}</p>"
    )


def run_language_identification(spark, model, pages):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return collect_dicts(
        identify_languages(with_conflicting_columns(pages_df), model).orderBy("page_id")
    )


def test_identifies_sample_pages_with_and_without_lang_attribute(
    spark, sample_dir, large_sample_dir
):
    pages_df = queries.read_table(spark, large_sample_dir, "pages")
    labels = dict(
        pages_df.selectExpr(
            "page_id", "regexp_extract(html, 'lang=\"(..)', 1)"
        ).collect()
    )
    undeclared_df = pages_df.selectExpr(
        "page_id", "url", "regexp_replace(html, ' lang=\"..\"', '') AS html"
    )
    model = LanguageModel.train(queries.read_table(spark, sample_dir, "documents"))
    rows = collect_dicts(identify_languages(undeclared_df, model))
    assert len(rows) == len(labels)
    assert np.mean([row["language"] == labels[row["page_id"]] for row in rows]) >= 0.97
    declared_rows = collect_dicts(queries.page_languages(spark, sample_dir))
    assert (
        np.mean([row["language"] == row["declared"] for row in declared_rows]) >= 0.95
    )


def test_page_without_text_falls_back_to_url_and_declared_language(spark, model):
    text_pages = [
        ("https://shop.bonjour.example/", make_html_page(SENTENCES["fr"]))
    ] * 10
    text_pages += [("https://de.bonjour.example/", make_html_page(SENTENCES["de"]))] * 6
    text_pages += [
        (f"https://site{i}.example/", make_html_page(SENTENCES["en"]))
        for i in range(30)
    ]
    expected_by_page = {
        ("HTTP://user@DE.Bonjour.example.:8080/x", make_html_page()): "de",
        ("https://new.bonjour.example", None): "fr",
        ("https://unseen.example", ""): "en",
        ("https://unseen.example.de", make_html_page("12345")): "de",
        ("not an address", make_html_page(declared="FR-ca")): "fr",
        (None, '<meta http-equiv="Content-Language" content="de">'): "de",
        (None, make_html_page(declared="tlh")): "en",
    }
    rows = run_language_identification(spark, model, [*expected_by_page, *text_pages])[
        : len(expected_by_page)
    ]
    assert [(row["text_language"], row["language"]) for row in rows] == [
        (None, code) for code in expected_by_page.values()
    ]


def test_text_overrides_wrong_declared_language_and_ignores_boilerplate(spark, model):
    boilerplate = "".join(
        f"<{tag}>{SENTENCES['en'] * 9}</{tag}>" for tag in ("script", "nav", "footer")
    )
    long_page = make_html_page(SENTENCES["fr"] * 20_000) + "<script" * 20_000
    pages = [
        make_html_page(SENTENCES["de"].replace("ü", "&uuml;") + boilerplate, "en"),
        long_page,
    ]
    rows = run_language_identification(
        spark, model, [("//a.example", html) for html in pages]
    )
    assert [row["language"] for row in rows] == ["de", "fr"]


def test_posterior_matches_reference_formula(spark, model, rng):
    hosts = [
        "a.x.example",
        "b.x.example",
        "y.example",
        "p.co.uk",
        "www.q.co.uk",
        "q.co.uk",
        None,
    ]
    domains = dict(
        zip(
            hosts,
            [
                "x.example",
                "x.example",
                "y.example",
                "p.co.uk",
                "q.co.uk",
                "q.co.uk",
                None,
            ],
        )
    )
    pages = [
        (
            rng.choice(hosts),
            rng.choice(["en", "fr", None]),
            rng.choice(["", "le", "un", "a"]),
        )
        for _ in range(40)
    ]
    log_likelihoods = model.log_likelihoods(pa.array([text for *_, text in pages]))
    text_probs = (
        softmax(log_likelihoods) * np.array([bool(text) for *_, text in pages])[:, None]
    )

    def expected_confidence(page_id):
        def leave_one_out_counts(key):
            group_mask = [
                i != page_id and key(page) == key(pages[page_id]) is not None
                for i, page in enumerate(pages)
            ]
            return text_probs[group_mask].sum(axis=0)

        def normalize(values):
            return values / values.sum()

        def biased_prior(language):
            return normalize(
                0.2 * global_prior + 0.8 * (np.array(model.languages) == language)
            )

        host, declared, _ = pages[page_id]
        global_prior = normalize(leave_one_out_counts(lambda page: True) + 1)
        prior = biased_prior("en" if host and host.endswith(".uk") else None)
        for group_key in (
            lambda p: p[0] and p[0].split(".")[-1],
            lambda p: domains[p[0]],
            lambda p: p[0],
        ):
            prior = normalize(leave_one_out_counts(group_key) + 5 * prior)
        declared_ratio = (
            normalize(
                leave_one_out_counts(lambda page: page[1]) + 5 * biased_prior(declared)
            )
            / global_prior
        )
        return normalize(
            np.exp(log_likelihoods[page_id]) * prior * declared_ratio
        ).max()

    rows = run_language_identification(
        spark,
        model,
        [
            (host and f"//{host}", make_html_page(text, declared))
            for host, declared, text in pages
        ],
    )
    assert [row["confidence"] for row in rows] == pytest.approx(
        list(map(expected_confidence, range(len(pages))))
    )


def test_handles_empty_input_and_rejects_too_many_languages(spark, model):
    labelled_df = create_df(spark, "lang string, text string", list(SENTENCES.items()))
    pages_df = create_df(spark, PAGES_SCHEMA, [(None, None, "text")] * 2)
    untrained_result_df = identify_languages(
        pages_df, LanguageModel.train(labelled_df.limit(0))
    )
    assert tuples(untrained_result_df.select("page_id", "language")) == Counter(
        {(None, "und"): 2}
    )
    assert run_language_identification(spark, model, []) == []
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.train(labelled_df, max_languages=2)
