import os

import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, build_edge_case_corpus


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def corpus():
    return build_edge_case_corpus()


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus, DOCUMENT_SCHEMA).coalesce(3).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return data_dir
