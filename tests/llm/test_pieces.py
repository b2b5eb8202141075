from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from callgauge.llm.pieces import PieceModel, decode_ids, encode_texts
from callgauge.llm.queries import sentencepiece_ids
from tests.llm.corpora import make_documents_df, row_counts, with_clashing_columns

FRAGMENTS = st.sampled_from(
    [" ", "    ", "\n", *"▁ the ing a aaa == <s> <0x41>".split()]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=20).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def bpe(tokenizer_dir):
    serialized = Path(tokenizer_dir, "piece_bpe_32k.model").read_bytes()
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


@pytest.fixture(scope="module")
def unigram(bpe):
    """Build a unigram model from the BPE vocabulary, without the byte fallback pieces.

    Scores are synthetic and chosen to sum without floating-point rounding error.
    """
    proto = ModelProto.FromString(bpe[1].serialized_model_proto())
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        TrainerSpec.UNIGRAM,
        False,
    )
    del proto.pieces[3:259]
    for piece_id, piece in enumerate(proto.pieces):
        piece.score = -2 - piece_id * 7919 % 4096 / 256
    serialized = proto.SerializeToString()
    return PieceModel(serialized), SentencePieceProcessor(model_proto=serialized)


@HYPOTHESIS_SETTINGS
@given(text=TEXTS)
def test_encode_and_decode_match_sentencepiece(bpe, unigram, text):
    for model, reference in (bpe, unigram):
        ids = model.encode(pa.array([text]))
        assert ids.to_pylist() == [reference.encode(text)]
        assert model.decode(ids).to_pylist() == reference.decode(ids.to_pylist())


def test_corpus_round_trips_through_encode_and_decode(
    spark, corpus, corpus_dir, tokenizer_dir, bpe
):
    model, reference = bpe
    encoded_df = sentencepiece_ids(spark, corpus_dir, tokenizer_dir)
    assert {
        row.doc_id: (row.token_ids, row.round_trip) for row in encoded_df.collect()
    } == {
        doc.doc_id: (
            (None, None) if doc.text is None else (reference.encode(doc.text), True)
        )
        for doc in corpus
    }
    assert row_counts(decode_ids(encoded_df, model)) == Counter(
        doc[:2] for doc in corpus
    )


def test_handles_edge_case_rows_and_token_ids(spark, bpe):
    model, _ = bpe
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(1, "a"), (1, "a"), (None, "a▁b")])
    )
    round_trips = row_counts(encode_texts(docs_df, model), "doc_id", "round_trip")
    assert round_trips == {(1, True): 2, (None, False): 1}
    assert decode_ids(
        encode_texts(make_documents_df(spark, []), model), model
    ).isEmpty()
    edge_case_ids = [1, 264, None, 10**6, 258, 2]
    ids_df = spark.createDataFrame(
        [(1, edge_case_ids)], "doc_id int, token_ids array<int>"
    )
    assert decode_ids(ids_df, model).first().text == "a ⁇  ⁇ �"
