"""Test language identification accuracy on held-out data and the effect of each signal."""

import pytest
from pyspark.sql import functions as F

from clickspark.llm.documents import DocumentFields
from clickspark.llm.language import (
    TrigramModel,
    extract_declared_language,
    identify_languages,
    filter_by_language_confidence,
    extract_visible_text,
)
from clickspark.llm.queries import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
)
from tests.support import create_df, rows

# Two synthetic languages that share one word.
GERMAN = "und der nicht"
FRENCH = "les des pours"
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        ("de", f"{GERMAN} {EITHER}"),
        ("fr", f"{FRENCH} {EITHER}"),
        (None, "unlabelled"),
        ("de", None),
    ]
    return TrigramModel.fit(create_df(spark, "lang string, text string", training_rows))


def test_accuracy_on_held_out_documents_and_pages(spark, data_root):
    docs, pages = (
        read_corpus_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "pages")
    )
    is_held_out = F.xxhash64("text") % 4 == 0
    model = TrigramModel.fit(docs.filter(~is_held_out))
    predictions = identify_languages(
        docs.filter(is_held_out), model, F.col("source")
    ).join(docs, "doc_id")
    accuracy, acceptance_rate = predictions.selectExpr(
        "avg(int(language = lang))", "avg(int(accepted))"
    ).first()
    assert accuracy >= 0.95 and acceptance_rate >= 0.99

    pages_with_text = pages.withColumn("text", extract_visible_text(F.col("html")))
    predictions = identify_languages(
        pages_with_text,
        model,
        F.col("url"),
        extract_declared_language(F.col("html")),
        fields=DocumentFields("page_id"),
    )
    # A sample page's URL path contains its ground-truth language and is not used as a signal.
    labelled_predictions = predictions.join(
        pages.selectExpr("page_id", "split_part(url, '/', 4) AS lang"), "page_id"
    )
    combined_accuracy, text_only_accuracy = labelled_predictions.selectExpr(
        "avg(int(language = lang))", "avg(int(text_language = lang))"
    ).first()
    assert combined_accuracy >= text_only_accuracy >= 0.9


def test_metadata_signals_resolve_ambiguous_text_without_overriding_clear_text(
    spark, model
):
    background_docs = [
        *[(FRENCH, "https://paris.site.example/page", "fr")] * 30,
        *[(GERMAN, "https://berlin.site.example/page", "de")] * 200,
        *[(FRENCH, "http://www.shop.co.zz", None)] * 20,
        *[(GERMAN, "http://www.laden.co.zz", None)] * 40,
        *[(FRENCH, f"http://site{i}.quebec/", "en") for i in range(20)],
    ]
    cases = {
        (EITHER, "HTTP://user@Paris.site.example.:80/?x", None): "fr",
        (EITHER, "https://new.site.example", None): "de",
        (EITHER, "https://new.shop.co.zz", None): "fr",
        (EITHER, "https://unseen.quebec", None): "fr",
        (EITHER, "https://unseen.fr", None): "fr",
        (EITHER, "https://unseen.one", None): "de",
        (EITHER, "https://unseen.two", "FR-ca"): "fr",
        # In this corpus, the pages that declare English are actually French.
        (EITHER, "https://unseen.three", "en"): "fr",
        (GERMAN, "https://paris.site.example", "fr"): "de",
        (FRENCH, None, None): "fr",
    }
    records = [(doc_id, *row) for doc_id, row in enumerate([*cases, *background_docs])]
    docs = create_df(
        spark, "doc_id long, text string, host string, declared string", records
    )
    actual = rows(
        identify_languages(docs, model, F.col("host"), F.col("declared")),
        "doc_id",
        "language",
    )
    assert actual[: len(cases)] == list(enumerate(cases.values()))


def test_tie_selects_first_language_and_is_rejected_below_min_confidence(spark, model):
    (row,) = identify_languages(
        documents(spark, [EITHER]), model, min_confidence=0.6
    ).collect()
    assert (row.language, round(row.confidence, 3), row.accepted) == ("de", 0.5, False)


def test_filter_keeps_only_known_languages(spark, model):
    texts = [GERMAN, GERMAN, f"{FRENCH} " * 50_000, "12345 !?", *EDGE_CASE_TEXTS]
    filtered = filter_by_language_confidence(
        documents(spark, texts, [7, 7, None, *range(8, 9 + len(EDGE_CASE_TEXTS))]),
        model,
    )
    # Document 12 is a single letter, too short to reject as an unknown language, so it gets the majority language.
    assert rows(filtered, "doc_id", "lang") == [
        (None, "fr"),
        (7, "de"),
        (7, "de"),
        (12, "de"),
    ]
    assert_conflicting_columns_preserved(filtered.collect())


def test_extracts_language_and_text_from_malformed_html(spark):
    pages = [
        "<HTML dir=ltr Lang='de-AT'><script>a</p></script>b&amp;<!-- c --><nav>d</nav>e",
        "f<style>g",
        "< h",
        None,
    ]
    html = F.col("html")
    extracted = create_df(spark, "html string", [(page,) for page in pages]).select(
        extract_declared_language(html), extract_visible_text(html)
    )
    expected = [("de-AT", ["b", "e"]), ("", ["f"]), ("", ["<", "h"]), (None, None)]
    assert [
        (tag, text and text.split()) for tag, text in extracted.collect()
    ] == expected


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert rows(identify_languages(documents(spark, []), model)) == []
    untrained_model = TrigramModel.fit(create_df(spark, "lang string, text string", []))
    assert rows(
        identify_languages(documents(spark, [GERMAN]), untrained_model),
        "language",
        "accepted",
    ) == [("und", False)]
