from collections import Counter

import pytest

import corpus_pipeline
from callgauge.sources.scratch import materialize
from tests.llm.corpora import (
    brute_force_components,
    make_documents_df,
    row_counts,
    with_clashing_columns,
    brute_force_span_dedup,
    split_words,
)


def test_each_stage_processes_previous_stage_output(spark, corpus, corpus_dir):
    docs_df = with_clashing_columns(make_documents_df(spark, corpus + corpus[:40]))
    input_dtypes, results = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        results.append(docs_df.collect())
    lang_filtered, exact_deduped, near_deduped, passage_deduped, pieces = results

    retained_ids = {row.doc_id for row in lang_filtered}
    assert {doc.doc_id for doc in corpus if doc.lang} <= retained_ids
    assert all(any(map(str.isalpha, row.text)) for row in lang_filtered)

    content_counts = Counter("".join(split_words(row.text)) for row in exact_deduped)
    assert content_counts == Counter(
        {"".join(split_words(row.text)) for row in lang_filtered}
    )

    roots = set(brute_force_components(exact_deduped, width=5, percent=80).values())
    assert sorted(row.doc_id for row in near_deduped) == sorted(roots) and len(
        roots
    ) < len(exact_deduped)

    expected_words = brute_force_span_dedup(near_deduped, window=20)
    assert {row.doc_id: split_words(row.text) for row in passage_deduped} == {
        n: w for n, w in expected_words.items() if w
    }
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in passage_deduped}


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, corpus_dir, tmp_path, monkeypatch
):
    def run_with_filters(**conditions):
        stages = [
            (
                name,
                lambda spark, docs_df, sf_dir, condition=condition: docs_df.filter(
                    condition
                ),
            )
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, corpus_dir, str(tmp_path))

    failing_condition = "assert_true(doc_id is null, 'stopped') is null"
    with pytest.raises(Exception, match="stopped"):
        run_with_filters(first="doc_id > 100", second=failing_condition)
    actual = row_counts(
        run_with_filters(first=failing_condition, second="doc_id < 900"), "doc_id"
    )
    assert actual == Counter((doc.doc_id,) for doc in corpus if 100 < doc.doc_id < 900)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert not row_counts(corpus_pipeline.run(spark, str(tmp_path)), "sequence_id")


def test_stages_handle_null_and_blank_texts(spark, corpus_dir):
    docs_df = make_documents_df(spark, [(1, None), (2, ""), (None, " \n")])
    output_counts = [
        stage(spark, docs_df, corpus_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert output_counts == [0, 1, 3, 3, 3]
