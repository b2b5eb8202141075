from collections import Counter

from callgauge.llm.line_dedup import remove_boilerplate
from callgauge.llm.queries import boilerplate_free_texts
from tests.llm.corpora import (
    assert_matches_sql,
    make_documents_df,
    row_counts,
    with_clashing_columns,
)


def test_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(spark, boilerplate_free_texts, corpus_dir)


def test_boilerplate_detection_depends_only_on_distinct_site_count(spark, no_broadcast):
    rows = [
        (1, "menu\nown\n\nlocal\nmenu", None, "a"),
        (1, "menu\nown\n\nlocal\nmenu", None, "a"),
        (1, "local\n\tmenu \r\n", None, ""),
        (None, "menu", None, "b"),
        (4, "local\nmenu\n", None, None),
        (5, None, None, "c"),
        (6, "", None, "c"),
    ]
    cleaned_df = remove_boilerplate(
        with_clashing_columns(make_documents_df(spark, rows)), min_sites=3
    )
    assert row_counts(cleaned_df) == Counter(
        [
            (1, "own\n\nlocal", 5, 2),
            (1, "own\n\nlocal", 5, 2),
            (1, "local\n", 3, 1),
            (None, "", 1, 1),
            (4, "local\n", 3, 1),
            (5, None, 0, 0),
            (6, "", 1, 0),
        ]
    )


def test_threshold_is_exact_with_low_precision_sketch(spark):
    site_counts = [20, *range(190, 211), 900]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            None,
            f"site{site}",
        )
        for site in range(900)
    ]
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=200, sketch_bits=7
    )
    expected = [f"on {n} sites" for n in site_counts if n < 200]
    assert cleaned_df.filter("doc_id = 0").first().text.split("\n") == expected


def test_handles_document_with_many_lines(spark):
    text = "\n".join(f"line {n}\nmenu" for n in range(100_000))
    docs_df = make_documents_df(spark, [(1, text, None, "a"), (2, "menu", None, "b")])
    row = remove_boilerplate(docs_df, min_sites=2).filter("doc_id = 1").first()
    assert row.n_removed == 100_000 and row.text == text.replace("\nmenu", "")


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents_df(spark, [])).isEmpty()
