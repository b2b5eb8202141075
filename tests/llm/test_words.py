import random

import pyarrow as pa

from callgauge.llm.tasks import iter_chunks
from callgauge.llm.words import TokenCache, TokenizedTexts
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, split_words


def test_token_cache_returns_correct_ids_after_repeated_overflow():
    def encode_as_bytes(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    rng = random.Random(0)
    cache = TokenCache(encode_as_bytes, max_bytes=2000)
    for _ in range(30):
        texts = [" ".join(generate_words(rng, 50)), *rng.sample(EDGE_CASE_TEXTS, 3)]
        tokenized = TokenizedTexts(pa.array(["skipped", *texts]).slice(1))
        ids = cache.encode(tokenized.distinct, tokenized.codes, tokenized.offsets)
        assert ids.to_pylist() == [
            list("".join(split_words(text)).encode()) for text in texts
        ]


def test_chunks_are_bounded_and_never_split_a_text():
    texts = ["x" * 500_000] * 20 + [None, "y" * 9_000_000, ""]
    chunks = [
        chunk[0].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})])
    ]
    assert sum(chunks, []) == texts and max(map(len, chunks)) <= 5
