import random
from collections import Counter

import pytest

from callgauge.llm.passage_dedup import drop_repeated_passages, remove_repeated_passages
from callgauge.llm.queries import repeated_passage_removals
from callgauge.session import default_settings
from tests.llm.corpora import (
    assert_matches_sql,
    make_documents_df,
    row_counts,
    with_clashing_columns,
    brute_force_span_dedup,
    split_words,
)


def test_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(spark, repeated_passage_removals, corpus_dir)


@pytest.mark.parametrize(
    ("window", "hot_count"), [(1, 1000), (12, 10**6), (14, 40), (20, 1)]
)
def test_matches_brute_force_on_two_word_vocabulary(spark, window, hot_count):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("aab", k=rng.randint(0, 150))) for _ in range(150)]
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    ):
        docs_df = make_documents_df(spark, enumerate(texts))
        rows = remove_repeated_passages(docs_df, window, hot_count).collect()
    expected = brute_force_span_dedup(list(enumerate(texts)), window)
    assert {row.doc_id: split_words(row.text) for row in rows} == expected
    assert all(row.n_words - row.n_removed == len(expected[row.doc_id]) for row in rows)
    assert any(row.n_removed for row in rows)


def test_reports_spans_and_handles_whitespace_and_null_or_duplicate_ids(spark):
    rows = [(5, " a b\tc\n")] * 2 + [
        (None, "x\n\na b c\ny  z a b c"),
        (6, None),
        (7, ""),
    ]
    result_df = remove_repeated_passages(
        with_clashing_columns(make_documents_df(spark, rows)), window=3
    )
    assert Counter((*row[:4], tuple(row.spans)) for row in result_df.collect()) == {
        (5, " a b\tc\n", 3, 0, ()): 2,
        (None, "x\n\ny  z ", 9, 6, ((1, 4), (6, 9))): 1,
        (6, None, 0, 0, ()): 1,
        (7, "", 0, 0, ()): 1,
    }


def test_deduplicates_passages_within_long_repetitive_document(spark):
    row = remove_repeated_passages(
        make_documents_df(spark, [(1, "to and fro " * 400_000)])
    ).first()
    assert (row.text, row.n_words) == ("to and fro ", 1_200_000)


def test_preserves_columns_and_only_drops_rows_emptied_by_dedup(spark):
    unchanged_rows = [(1, "a b c", "en", "s", 99), (4, None), (5, " ")]
    rows = [*unchanged_rows, (2, "a b c é", "en", None, 7), (3, "a b c")]
    deduped_df = drop_repeated_passages(
        with_clashing_columns(make_documents_df(spark, rows)), window=3
    )
    expected_df = with_clashing_columns(
        make_documents_df(spark, [*unchanged_rows, (2, "é", "en", None, 1)])
    )
    assert deduped_df.dtypes == expected_df.dtypes and row_counts(
        deduped_df
    ) == row_counts(expected_df)
