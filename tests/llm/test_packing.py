import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from callgauge.llm.packing import HarmonicPacker, TextEncoder, pack_documents
from callgauge.llm.queries import packed_pieces
from tests.llm.corpora import make_documents_df, with_clashing_columns


def get_covered_lengths(pieces, group_col, offset_col):
    """Return the total piece length per group, asserting that there are no gaps or overlaps."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == end_offsets[piece[group_col]] and piece.length > 0
        end_offsets[piece[group_col]] += piece.length
    return end_offsets


def test_every_token_is_packed_exactly_once(spark, corpus, corpus_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    tokens_by_doc = {
        doc.doc_id: [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 2]
        for doc in corpus
    }
    pieces = packed_pieces(spark, corpus_dir, tokenizer_dir).collect()
    assert get_covered_lengths(pieces, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            array("I", token_ids[piece.start :][: piece.length])
        )
    lengths = get_covered_lengths(pieces, "sequence_id", "offset").values()
    assert max(lengths) <= 4096 and sum(lengths) > 0.9 * 4096 * len(lengths)


def test_packs_edge_case_rows_with_whitespace_preserving_tokenizer(
    spark, tokenizer_dir
):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    encoder = TextEncoder.from_file(path, end_id=50256)
    packer = HarmonicPacker(16, max_padding=0.5)
    rows = [(1, " a  b\n"), (1, " a  b\n"), (None, "é"), (2, None), (3, "")]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    pieces = pack_documents(docs_df, encoder, packer).collect()
    decode = Tokenizer.from_file(path).decode
    texts = Counter(
        (piece.doc_id, decode(array("I", piece.token_ids))) for piece in pieces
    )
    assert texts == Counter((doc_id, text or "") for doc_id, text in rows)
    assert pack_documents(make_documents_df(spark, []), encoder).isEmpty()


@pytest.mark.parametrize(
    ("capacity", "max_padding"), [(4096, 0.03), (100, 0.1), (64, 0.5), (1, 0.03)]
)
def test_sequence_of_size_class_k_has_k_pieces_and_bounded_padding(
    capacity, max_padding
):
    rng = random.Random(0)
    packer = HarmonicPacker(capacity, max_padding)
    lengths = [1 + int(rng.lognormvariate(-2, 1.5) * capacity) for _ in range(5000)]
    pending = [
        piece
        for n, size in enumerate(lengths)
        for piece in packer.cut(n, bytes(4 * size))
    ]
    total_tokens = 0
    for pieces in packer.fill(pending.pop() for _ in range(len(pending))):
        sequence_length = sum(piece.length for piece in pieces)
        total_tokens += sequence_length
        assert sequence_length <= capacity
        if pending:
            (size_class,) = {packer.size_class(piece.length) for piece in pieces}
            assert size_class in (len(pieces), packer.last_class)
            assert sequence_length >= capacity * (1 - max_padding)
    assert total_tokens == sum(lengths)
