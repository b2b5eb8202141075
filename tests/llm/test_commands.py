"""Tests for the CLI and model persistence. All documents and turns are synthetic."""

import random
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from callgauge.llm.chat import PART_SCHEMA
from callgauge.llm.class_model import ClassModel, fit_class_model
from callgauge.llm.cli import main
from callgauge.llm.language import LanguageModel, fit_languages
from tests.llm.corpora import make_documents_df, generate_words, row_counts

TEXT = " ".join(generate_words(random.Random(0), 80))
DOCS = [
    (1, f"{TEXT}\nfooter", "en", "a"),
    (2, f"{TEXT}\nfooter", "en", "a"),
    (3, f"{TEXT} more", "en", "b"),
    (4, "стно тона\nfooter", "ru", "b"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a command on a DataFrame (``DOCS`` by default) and return its output directory."""
    paths = (f"{tmp_path}/{index}" for index in count())

    def run_command(command, input_df=None):
        input_path, output_path = next(paths), next(paths)
        (
            make_documents_df(spark, DOCS) if input_df is None else input_df
        ).write.parquet(input_path)
        main([*command.split(), "--input", input_path, "--output", output_path])
        return output_path

    return run_command


@pytest.mark.parametrize("n_training", [0, 60])
def test_save_and_load_preserves_model_predictions(spark, corpus, tmp_path, n_training):
    train_df = make_documents_df(spark, corpus[:n_training])
    eval_df = make_documents_df(spark, corpus[50:70])
    language_model = fit_languages(train_df)
    language_model.save(spark, f"{tmp_path}/languages")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/languages")
    assert row_counts(loaded_model.predict(eval_df)) == row_counts(
        language_model.predict(eval_df)
    )

    class_model = fit_class_model(
        train_df, 6, sweeps=1, common_share=0.004, broadcast_share=0.002
    )
    class_model.save(f"{tmp_path}/classes")
    loaded_model = ClassModel.load(spark, f"{tmp_path}/classes")
    before, after = (
        m.score(eval_df).sort("doc_id").toPandas().to_numpy()
        for m in (class_model, loaded_model)
    )
    assert after == pytest.approx(before)
    with pytest.raises(AnalysisException, match="already exists"):
        class_model.save(f"{tmp_path}/classes")


def test_inference_commands_use_models_saved_by_fit_commands(spark, run):
    predictions_df = spark.read.parquet(run(f"identify --model {run('fit-languages')}"))
    assert set(row_counts(predictions_df, "doc_id", "lang_pred")) == {
        (doc[0], doc[2]) for doc in DOCS
    }
    scores_df = spark.read.parquet(run(f"score --model {run('fit-classes')}"))
    assert scores_df.where("n_known = n_tokens and score < 0").count() == len(DOCS)


@pytest.mark.parametrize(
    ("command", "texts"),
    [
        ("drop-copies", [DOCS[0][1], DOCS[2][1], DOCS[3][1]]),
        ("drop-near-copies --threshold 0.9", [DOCS[0][1], DOCS[3][1]]),
        ("drop-boilerplate --min-sites 2", [TEXT, TEXT, DOCS[2][1], "стно тона"]),
        ("drop-passages", [DOCS[0][1], "more", DOCS[3][1]]),
    ],
)
def test_cleaning_commands(spark, run, command, texts):
    assert [
        row.text for row in spark.read.parquet(run(command)).sort("doc_id").collect()
    ] == texts


def test_tokenization_and_packing_commands(spark, run, tokenizer_dir):
    tokenizer_option = f"--tokenizer {tokenizer_dir}/piece_bpe_32k.model"
    decoded_path = run(
        f"decode {tokenizer_option}",
        spark.read.parquet(run(f"encode {tokenizer_option}")),
    )
    assert set(row_counts(spark.read.parquet(decoded_path))) == {
        doc[:2] for doc in DOCS
    }
    packed_path = run(
        f"pack --tokenizer {tokenizer_dir}/word_bpe_49k.json --end-id 2 --capacity 16"
    )
    assert (
        spark.read.parquet(packed_path).selectExpr("max(offset + length)").first()[0]
        == 16
    )


def test_chat_and_search_commands(spark, run, tmp_path):
    schema = f"conv_id bigint, turn int, role string, parts array<{PART_SCHEMA}>"
    turns_df = spark.createDataFrame(
        [(1, n, "user", [{"text": "hi"}]) for n in range(3)], schema
    )
    assert (
        spark.read.parquet(run("format-chats --segment-turns 2", turns_df)).count() == 2
    )

    vectors_df = spark.range(1, 4).selectExpr("id as vec_id", "array(id) as vector")
    queries_path = f"{tmp_path}/queries"
    vectors_df.where("vec_id = 1").write.parquet(queries_path)
    result_df = spark.read.parquet(
        run(f"search --queries {queries_path} --top 1", vectors_df)
    )
    assert row_counts(result_df) == {(1, 1, 3, 3): 1}
