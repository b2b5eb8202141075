import random
import zlib
from collections import Counter

from callgauge.llm.language import drop_unidentified, fit_languages
from callgauge.llm.queries import predicted_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_words,
    row_counts,
    with_clashing_columns,
)


def test_predicts_held_out_docs_without_label_leakage(spark, tmp_path):
    rng = random.Random(0)
    true_labels = {n: rng.choice(list(SYLLABLES)) for n in range(300)}
    held_out = {n for n in true_labels if zlib.crc32(str(n).encode()) % 4 == 2}
    rows = [
        (
            n,
            " ".join(generate_words(rng, rng.randint(2, 30), lang)),
            "leak" if n in held_out else lang,
        )
        for n, lang in true_labels.items()
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = predicted_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == true_labels
    assert {row.doc_id for row in predictions if row.held_out} == held_out
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_known_words_take_precedence_and_oov_words_back_off_to_char_ngrams(spark):
    train_rows = [
        (1, "abab ababab abba " * 9, "ab"),
        (2, "xyz zyx xxyy " * 9 + "baba", "xy"),
    ]
    model = fit_languages(
        make_documents_df(spark, [*train_rows, (3, None, "no"), (4, "xyz", None)])
    )
    expected = {
        "Baba!": "xy",
        "abababab": "ab",
        "qqzyq": "xy",
        "qxq": "xy",
        "qqq": "ab",
    }
    docs_df = make_documents_df(spark, enumerate(expected))
    predictions = {
        row.text: row for row in model.predict(docs_df, carry=["text"]).collect()
    }
    assert {text: row.lang_pred for text, row in predictions.items()} == expected
    assert predictions["qqq"].score == 0.5


def test_size_limited_model_handles_edge_case_texts(spark, corpus):
    model = fit_languages(
        with_clashing_columns(make_documents_df(spark, corpus)), max_entries=1500
    )
    assert 0 < sum(len(features.gains) for features in model.features.values()) <= 1500
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3])]
    predictions = model.predict(make_documents_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == Counter((n, any(map(str.isalpha, text or ""))) for n, text in rows)
    assert all(0 <= row.score <= 1 for row in predictions)

    expected_rows = [(1, "thing erly"), (1, "thing erly"), (None, "стно тона")]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*expected_rows, (2, None), (3, "12"), (4, "日本語")])
    )
    expected_df = with_clashing_columns(make_documents_df(spark, expected_rows))
    assert row_counts(drop_unidentified(docs_df, model)) == row_counts(expected_df)


def test_model_without_labels_predicts_und_and_only_drops_texts_without_letters(spark):
    docs_df = make_documents_df(spark, [(1, "word"), (2, "42")])
    model = fit_languages(docs_df)
    assert row_counts(model.predict(docs_df), "lang_pred", "score") == {("und", 0): 2}
    assert row_counts(drop_unidentified(docs_df, model), "doc_id") == {(1,): 1}
