"""Tests for language identification. All pages and URLs defined here are synthetic."""

import pytest
from pyspark.sql import functions as F

from aeromart.llm.language import identify_languages, train_language_model
from aeromart.llm.queries import page_languages, read_table
from tests.llm.support import with_conflicting_columns
from tests.support import create_dataframe, rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
SENTENCES = {
    "de": "Der schnelle Zug fährt nicht durch die kleine Stadt, und wir warten auf den nächsten. ",
    "en": "The fast train does not stop in this little town, and we are waiting for the next one. ",
    "fr": "Le train rapide ne s'arrête pas dans cette petite ville, et nous attendons le prochain. ",
}


def make_html_page(language, declared=""):
    return f"<html lang='{declared}'><p>{SENTENCES[language] * 12}</p></html>"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (doc_id, *example)
        for doc_id, example in enumerate(
            [*SENTENCES.items(), (None, "x"), ("es", None)]
        )
    ]
    return train_language_model(
        create_dataframe(
            spark, "doc_id bigint, lang string, text string", training_rows
        )
    )


def test_uses_strongest_available_language_signal(spark, model):
    background_pages = [
        (f"https://site{i}.example.com/", make_html_page("en", "en")) for i in range(30)
    ]
    background_pages += [
        (f"http://www.zug.test/{i}", make_html_page("de")) for i in range(20)
    ]
    background_pages += [
        (f"http://{subdomain}.gare.co.uk/", make_html_page("fr"))
        for subdomain in "abcdefgh"
        for _ in range(3)
    ]
    cases = [
        ("https://new.example.com", make_html_page("de", declared="en"), "de"),
        (
            "https://new.example.com",
            f"<HTML xml:lang=FR-ca><script>{SENTENCES['en'] * 20}</script>",
            "fr",
        ),
        (
            "https://new.example.com",
            "<meta http-equiv='Content-Language' content='de'>",
            "de",
        ),
        ("https://user@WWW.Zug.test.:8080/?a=b.fr", "", "de"),
        ("unseen.gare.co.uk/path", "", "fr"),
        ("https://unseen.example.de", "", "de"),
        ("https://unseen.example.org", "", "en"),
    ]
    pages_df = create_dataframe(
        spark,
        PAGES_SCHEMA,
        [(page_id, *page[:2]) for page_id, page in enumerate(cases + background_pages)],
    )
    predictions = rows(identify_languages(pages_df, model))[: len(cases)]
    assert [row[1] for row in predictions] == [expected for _, _, expected in cases]
    assert predictions[0][2] > 0.9 > predictions[-1][2]
    assert predictions[0][3:] == ("de", "en", "new.example.com") and predictions[3][
        3:
    ] == (None, None, "www.zug.test")


def test_assigns_language_to_edge_case_pages(spark, model):
    long_html = "<p>" + "<br>" * 200_000 + SENTENCES["fr"] * 9 + "<script " * 20_000
    page_rows = [
        (1, "::", long_html),
        (2, "", make_html_page("en")),
        (2, "", make_html_page("en")),
        (None, None, None),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(create_dataframe(spark, PAGES_SCHEMA, page_rows)),
        model,
    )
    expected = [(1, "fr", None), (2, "en", None), (2, "en", None), (None, "en", None)]
    assert rows(predictions_df, "page_id", "lang", "host") == expected


def test_handles_ties_empty_input_and_untrained_model(spark, model):
    blank_page_df = create_dataframe(spark, PAGES_SCHEMA, [(1, None, "")])
    assert rows(identify_languages(blank_page_df, model), "lang", "confidence") == [
        ("de", pytest.approx(1 / 3))
    ]
    assert rows(identify_languages(blank_page_df.limit(0), model)) == []
    untrained_model = train_language_model(
        create_dataframe(spark, "doc_id bigint, lang string, text string", [])
    )
    assert rows(identify_languages(blank_page_df, untrained_model), "lang") == [
        ("und",)
    ]


def test_text_model_accuracy_on_held_out_documents(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id", "source AS url", "text AS html", "lang AS known"
    )
    held_out_df = pages_df.filter("page_id % 2 = 1")
    predictions_df = identify_languages(
        held_out_df, train_language_model(docs_df.filter("doc_id % 2 = 0"))
    ).join(held_out_df, "page_id")
    assert predictions_df.agg(F.expr("avg(int(lang = known))")).first()[0] > 0.98


def test_query_matches_language_code_in_url(spark, data_dir):
    pages_df = read_table(spark, data_dir, "pages")
    predictions = rows(
        page_languages(spark, data_dir).join(pages_df, "page_id"), "lang", "url"
    )
    assert (
        sum(f"/{lang}/" in url for lang, url in predictions) > 0.98 * pages_df.count()
    )
