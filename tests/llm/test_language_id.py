"""Tests for language identification on held-out documents, and for each signal on synthetic languages."""

from __future__ import annotations

import re

import numpy as np
import pytest

from barloom.llm import queries
from barloom.llm.language_id import (
    fit_text_model,
    identify_languages,
    filter_identified,
    extract_page_features,
)
from barloom.llm.tables import read_table
from tests.llm.made_up import EDGE_CASE_TEXTS, index_by_key, documents, generate_words

# The two synthetic languages are symmetric, so their shared word is equally likely in both.
SHARED_WORD = "mumu"
GERMAN, FRENCH = (
    " ".join([*generate_words(0, 300, syllables), SHARED_WORD])
    for syllables in ("ka ki ko", "le ly lo")
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_text_model(
        documents(spark, [GERMAN, FRENCH, "unlabelled"], lang=["de", "fr", None])
    )


def test_held_out_accuracy(sample_docs):
    held_out = sample_docs.filter("doc_id % 3 = 0")
    results = index_by_key(
        identify_languages(
            held_out,
            fit_text_model(sample_docs.filter("doc_id % 3 > 0")),
            host="source",
        )
    )
    correct = [
        results[doc]["kept"] and results[doc]["language"] == row["lang"]
        for doc, row in index_by_key(held_out).items()
    ]
    assert np.mean(correct) > 0.97


def test_query_covers_documents_and_pages(spark, small_dir):
    results = queries.languages(spark, small_dir).toArrow().to_pylist()
    pages = index_by_key(read_table(spark, small_dir, "pages"), "page_id")
    assert (
        len(results) == len(pages) + read_table(spark, small_dir, "documents").count()
    )
    page_rows = [row for row in results if row["doc_id"] is None]
    assert (
        np.mean(
            [
                f"/{row['language']}/" in pages[row["page_id"]]["url"]
                for row in page_rows
            ]
        )
        > 0.9
    )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    cases = [
        (SHARED_WORD, "a.one.com", None, "de"),
        (SHARED_WORD, "b.two.com", None, "fr"),
        (SHARED_WORD, "new.one.com", None, "de"),
        (SHARED_WORD, "new.two.com", None, "fr"),
        (SHARED_WORD, "french.one.com", None, "fr"),
        (SHARED_WORD, "unseen.de", None, "de"),
        (SHARED_WORD, "unseen.fr", None, "fr"),
        (SHARED_WORD, "x.org", "DE", "de"),
        (SHARED_WORD, "y.net", "fr", "fr"),
        (FRENCH, "a.one.com", "de", "fr"),
        *[(GERMAN, "a.one.com", "de", "de"), (FRENCH, "b.two.com", "fr", "fr")] * 60,
        *[(FRENCH, "french.one.com", None, "fr")] * 20,
    ]
    texts, hosts, declared, expected = zip(*cases)
    docs = documents(spark, texts, site=hosts, markup=declared)
    results = index_by_key(
        identify_languages(docs, model, host="site", declared="markup")
    )
    assert tuple(results[doc]["language"] for doc in sorted(results)) == expected
    assert len({results[doc]["text_language"] for doc in range(9)}) == 1


def test_unknown_scripts_and_edge_case_texts_are_undetermined(spark, model):
    russian = "Это совсем другой язык, которого модель не знает. " * 3
    texts = [GERMAN, russian, "12 345 !?", *EDGE_CASE_TEXTS[:3], EDGE_CASE_TEXTS[-2]]
    results = index_by_key(identify_languages(documents(spark, texts), model))
    assert [(results[doc]["language"], results[doc]["kept"]) for doc in range(7)] == [
        ("de", True)
    ] + [("und", False)] * 6


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [GERMAN], lang=[None])
    assert identify_languages(docs, fit_text_model(docs)).first().language == "und"


def test_extracts_page_features(spark):
    html = "<HTML dir=ltr LANG='pt-BR'><style>p {}</style><script>'</p>'</script><!-- a <b> -->one&amp;<b>two<script>"
    rows = [(1, "HTTPS://user@Www.Example.co.uk:80/a?b", html), (2, None, None)]
    features = index_by_key(
        extract_page_features(
            spark.createDataFrame(rows, "page_id long, url string, html string")
        )
    )
    assert features[1]["text"].split() == ["one", "two"]
    assert (features[1]["host"], features[1]["declared"]) == ("www.example.co.uk", "pt")
    assert features[2] == {"doc_id": 2, "text": None, "host": None, "declared": None}


def test_unknown_languages_in_known_script_are_rejected_not_relabelled(
    spark, sample_docs
):
    # The same synthetic sentence in four languages that are not in the sample.
    sentences = {
        "it": "Il governo ha presentato ieri una nuova legge per sostenere le piccole imprese e le famiglie del sud.",
        "nl": "De regering heeft gisteren een nieuwe wet voorgesteld om kleine bedrijven in het zuiden te helpen.",
        "pt": "O governo apresentou ontem uma nova lei para apoiar as pequenas empresas e as famílias do sul.",
        "sv": "Regeringen presenterade igår en ny lag för att stödja små företag och familjer i söder.",
    }
    docs = documents(
        spark,
        [" ".join(generate_words(0, 20)), *sentences.values()],
        lang=[None, *sentences],
    )
    identified_df = filter_identified(docs, fit_text_model(sample_docs))
    assert [(row.doc_id, row.lang) for row in identified_df.collect()] == [(0, "en")]

    results = index_by_key(
        identify_languages(
            sample_docs,
            fit_text_model(sample_docs.filter("lang != 'fr'")),
            host="source",
        )
    )
    for language, expected in (("fr", "und"), ("en", "en")):
        doc_ids = [
            doc
            for doc, row in index_by_key(sample_docs).items()
            if row["lang"] == language
        ]
        assert np.mean([results[doc]["language"] == expected for doc in doc_ids]) > 0.97


def test_posteriors_match_reference_implementation(spark, model):
    def normalise(weights) -> np.ndarray:
        return np.divide(weights, sum(weights))

    def likelihood(text: str) -> np.ndarray:
        padded = [f" {word} ".encode() for word in re.findall("[a-z]+", text)]
        trigrams = [
            int.from_bytes(word[i : i + 3])
            for word in padded
            for i in range(len(word) - 2)
        ]
        scores = [
            sum(float(row[gram * 0x9E3779B1 % 2**32 >> 16]) for gram in trigrams)
            for row in model.log_ratios.value
        ]
        unknown_score = (
            model.floors[np.argmax(scores)] * len(trigrams) if max(scores) > 0 else 0
        )
        return normalise(np.exp(np.array([*scores, unknown_score]) / 3))

    def sum_likelihoods(host_suffix: str) -> np.ndarray:
        return sum(
            likelihood(text) for text, host, _ in rows if host.endswith(host_suffix)
        )

    hosts = ["a.one.com", "b.one.com", "c.two.com", "d.six.fr", "e.ten.fr"]
    lang_tags = ["de", None, "fr", "xx"]
    short_texts = [SHARED_WORD, "ka", "le ko", "lo", "xq", "ki z"] * 3
    rows = [
        (text, hosts[k % 5], lang_tags[k % 4]) for k, text in enumerate(short_texts)
    ]
    lang_index = {"de": 0, "fr": 1, "xx": 2}
    agreements = [
        likelihood(text)[lang_index[lang_tag]] for text, _, lang_tag in rows if lang_tag
    ]
    reliability = (sum(agreements) + 9) / (len(agreements) + 10)
    texts, sites, declared = zip(*rows)
    results = index_by_key(
        identify_languages(
            documents(spark, texts, site=sites, markup=declared),
            model,
            "site",
            "markup",
        )
    )
    for doc, (text, host, lang_tag) in enumerate(rows):
        prior = normalise(
            normalise(sum_likelihoods("") + 1) + [0, 4 * host.endswith(".fr"), 0]
        )
        levels = [
            sum_likelihoods(host[5:]),
            sum_likelihoods(host[1:]),
            sum_likelihoods(host),
            likelihood(text),
        ]
        for parent, child in zip(levels, levels[1:]):
            prior = normalise(parent - child + 10 * prior)
        tag_likelihood = [
            reliability if lang_index.get(lang_tag) == i else (1 - reliability) / 2
            for i in range(3)
        ]
        posterior = normalise(likelihood(text) * tag_likelihood * (prior + 1e-4))
        assert results[doc]["language"] == ("de", "fr", "und")[posterior.argmax()]
        assert results[doc]["confidence"] == pytest.approx(posterior.max(), rel=1e-6)
