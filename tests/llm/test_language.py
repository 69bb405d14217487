"""Test how each signal affects a page's predicted language. The pages and URLs are synthetic."""

import re

import pytest

from tests.llm.support import stored_rows, table, write_corpus
from tests.support import collect_sorted_rows
from weeklymart.llm import queries
from weeklymart.llm.language import (
    UNDETERMINED,
    fit_language_model,
    identify_document_languages,
    identify_languages,
)

TEXTS = {
    "de": "Die Kinder spielen nach der Schule gern im Garten und würden am liebsten nicht nach Hause gehen.",
    "en": "The children like to play in the garden after school and would rather not go home with their mother.",
    "fr": "Les enfants aiment jouer dans le jardin après l'école et ne veulent jamais rentrer chez leurs parents.",
}


@pytest.fixture(scope="module")
def found(spark_as_if_large):
    training_rows = [(1, text, language) for language, text in TEXTS.items()] + [
        (2, None, "en"),
        (3, "unlabelled", None),
    ]
    model = fit_language_model(table(spark_as_if_large, "documents", training_rows))
    crawl_rows = [(100, f"https://site{n}.org.uk/", TEXTS["en"]) for n in range(30)]
    crawl_rows += [(100, "https://www.revue.com/", TEXTS["fr"])] * 20 + [
        (100, "http://a.shop.co.uk", TEXTS["de"])
    ] * 10
    cases = [
        (1, "https://www.revue.com/", f'<html lang="fr"><p>{TEXTS["de"]}'),
        (2, "https://new.org/", "<HTML dir=ltr LANG='de-AT'>"),
        (3, "https://new.org/", '<meta content="fr_FR" property="og:locale">'),
        (4, "https://user@WWW.Revue.com.:8080/a", None),
        (5, "blog.revue.com/a", ""),
        (6, "https://unbekannt.de/", '<html lang="xx">'),
        (7, "http://other.co.uk", None),
        (8, None, None),
        (9, "http://[::1]/", f"<p>{TEXTS['en'] * 2_000}<p>{TEXTS['fr'] * 8_000}"),
        (None, "", TEXTS["de"]),
    ]
    return identify_languages(
        table(spark_as_if_large, "pages", crawl_rows + cases), model
    ).collect()


@pytest.mark.parametrize(
    "page_id, language",
    [
        pytest.param(1, "de", id="a clear text beats markup and host"),
        pytest.param(2, "de", id="the lang attribute"),
        pytest.param(3, "fr", id="a meta element"),
        pytest.param(4, "fr", id="the host's other pages"),
        pytest.param(5, "fr", id="the domain's other hosts"),
        pytest.param(6, "de", id="the country's suffix"),
        pytest.param(7, "en", id="a second-level suffix is no domain"),
        pytest.param(8, "en", id="the whole crawl"),
        pytest.param(9, "fr", id="a long page is read to its end"),
        pytest.param(None, "de", id="no id and no host"),
    ],
)
def test_predicts_language_from_available_signals(found, page_id, language):
    assert [row.language for row in found if row.page_id == page_id] == [language]


def test_confidence_increases_with_evidence_and_row_count_is_preserved(found):
    by_id = {row.page_id: row for row in found}
    assert (
        1 / 3 < by_id[8].confidence < by_id[4].confidence < by_id[1].confidence <= 1
        and len(found) == 70
    )
    assert by_id[1][-3:] == ("de", "fr", "fr") and by_id[8][-3:] == (None, None, "en")


def test_breaks_language_ties_alphabetically(spark):
    model = fit_language_model(
        table(spark, "documents", [(1, "same", "b"), (2, "same", "a")])
    )
    predictions_df = identify_languages(
        table(spark, "pages", [(1, "http://x.org", "same")]), model
    )
    assert collect_sorted_rows(predictions_df, "language", "confidence") == [("a", 0.5)]


def test_empty_document_falls_back_to_source_prior(spark):
    rows = [(0, TEXTS["de"], "de", "wiki")] * 9 + [(1, TEXTS["en"], "en", None)] * 12
    documents_df = table(
        spark, "documents", [*rows, (2, None, None, "wiki"), (None, "", None, None)]
    )
    predictions_df = identify_document_languages(
        documents_df, fit_language_model(documents_df)
    )
    assert set(collect_sorted_rows(predictions_df, "doc_id", "language")) == {
        (0, "de"),
        (1, "en"),
        (2, "de"),
        (None, "en"),
    }


def test_empty_tables(spark):
    model = fit_language_model(table(spark, "documents", []))
    assert (
        model.languages == [UNDETERMINED]
        and identify_languages(table(spark, "pages", []), model).isEmpty()
    )


def test_identifies_held_out_texts_without_markup(spark, sample_tables, tmp_path):
    rows = [tuple(row.values()) for row in stored_rows(sample_tables, "documents")]
    training_texts = {row[1] for row in rows[::2]}
    held_out = [row for row in rows[1::2] if row[1] not in training_texts]
    pages = [(doc_id, None, re.sub("[<&]", " ", text)) for doc_id, text, *_ in held_out]
    predictions_df = queries.text_languages(
        spark, write_corpus(tmp_path, documents=rows[::2], pages=pages)
    )
    languages = dict(collect_sorted_rows(predictions_df, "page_id", "language"))
    assert sum(languages[row[0]] == row[2] for row in held_out) >= 0.95 * len(held_out)
