"""SentencePiece encoding (a single Viterbi pass over an Aho-Corasick automaton) and decoding.

At each character, the automaton's output links give all pieces that end there, and each relaxes the
best score for that position. This is sufficient for a unigram model. In a BPE model the scores are
merge ranks, so one piece may follow another only if BPE on their concatenation yields the same two
pieces. Exactly one path satisfies this at every step, and it is the BPE encoding (van Antwerpen and
Neubeck, 2024). For both model types, the token ids match those of the SentencePiece library.
"""

import heapq
import math
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from callgauge.llm.tasks import Batches, PassthroughColumns, map_batches, map_texts
from callgauge.llm.words import (
    TokenCache,
    to_list_array,
    to_object_array,
    counts_to_offsets,
)

# SentencePiece's space marker, and its unknown-character penalty relative to the lowest piece score.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_PieceType = ModelProto.SentencePiece
_CACHED_PAIRS = 400_000
_ROWS_PER_DECODE = 512


class _Segmenter:
    """Finds the best segmentation of a word into the pieces in ``scores``."""

    def __init__(self, scores: dict[str, float], by_merging: bool):
        self._scores = scores
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        is_valid_bpe_pair = lru_cache(_CACHED_PAIRS)(self._survive_merging)
        self._may_follow = is_valid_bpe_pair if by_merging else lambda *pair: True
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (piece, len(piece), score))
        self._automaton.make_automaton()

    def split(self, word: str) -> list[str]:
        matches = self._automaton.iter(word)
        is_valid_pair = self._may_follow
        if not self._alphabet.issuperset(word):
            unknown_chars = (
                (end, c) for end, c in enumerate(word) if c not in self._alphabet
            )
            fallback_matches = (
                (end, (c, 1, self._unknown_score)) for end, c in unknown_chars
            )
            matches = heapq.merge(matches, fallback_matches)

        # Both lists are indexed by a prefix's last character, so index -1 is the empty prefix.
        best_scores = [-math.inf] * len(word) + [0.0]
        last_pieces = [""] * (len(word) + 1)
        for end, (piece, length, score) in matches:
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end] and is_valid_pair(
                last_pieces[end - length], piece
            ):
                best_scores[end], last_pieces[end] = path_score, piece

        pieces, end = [], len(word) - 1
        while end >= 0:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _survive_merging(self, *pair: str) -> bool:
        """Return whether BPE merges on the pair's characters, in rank order, reproduce the pair."""
        symbols = list("".join(pair))
        while len(symbols) > 1:
            ranks = [self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            if max(ranks) == -math.inf:
                break
            merge_idx = ranks.index(max(ranks))
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == [piece for piece in pair if piece]


class PieceModel:
    """A unigram or BPE model without user-defined symbols, whose pieces do not span words."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        self._spec = ModelProto.FromString(serialized)
        if self._spec.trainer_spec.model_type not in (
            TrainerSpec.UNIGRAM,
            TrainerSpec.BPE,
        ):
            raise ValueError("only unigram and BPE models are supported")
        for entry in self._spec.pieces:
            spans_words = _SPACE in entry.piece.lstrip(_SPACE)
            if spans_words or entry.type in (
                _PieceType.USER_DEFINED,
                _PieceType.UNUSED,
            ):
                raise ValueError(f"the piece {entry.piece!r} is not supported")

    @classmethod
    def from_file(cls, path: str) -> "PieceModel":
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return PieceModel, (self._serialized,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = map(
            self._normalizer.normalize, to_object_array(texts.fill_null(""))
        )
        words, offsets = self._split([text.encode() for text in normalized])
        token_ids = self._cache.encode(words.dictionary, words.indices, offsets)
        return (
            pc.if_else(texts.is_valid(), token_ids, None)
            if texts.null_count
            else token_ids
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        vocab_size = len(self._spec.pieces)
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < vocab_size),
            flat_ids,
            self._normalizer.unk_id(),
        )
        counts = token_ids.value_lengths().fill_null(0).to_numpy()
        raw_texts = to_object_array(
            pc.binary_join(to_list_array(self._surfaces.take(flat_ids), counts), b"")
        )
        dummy_prefix = b" " if self._spec.normalizer_spec.add_dummy_prefix else b""
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string(), mask=to_object_array(token_ids.is_null()))

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    def _split(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize at boundaries no piece spans: before runs of spaces and around newlines."""
        content = b"".join(texts)
        text_offsets = counts_to_offsets([len(text) for text in texts])
        data, (first, second, third) = (
            np.frombuffer(content + bytes(3), np.uint8),
            _SPACE.encode(),
        )
        is_boundary = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary[3:] &= ~is_boundary[:-3]
        if self._cuts_lines:
            newline_idx = np.flatnonzero(data == ord("\n"))
            is_boundary[newline_idx] = is_boundary[newline_idx + 1] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, content))
        )
        return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)

    @cached_property
    def _cuts_lines(self) -> bool:
        spans_lines = any("\n" in entry.piece for entry in self._spec.pieces)
        return self._spec.trainer_spec.byte_fallback and not spans_lines

    @cached_property
    def _cache(self) -> TokenCache:
        entries = self._spec.pieces
        trainer_spec = self._spec.trainer_spec
        scores = {
            entry.piece: entry.score
            for entry in entries
            if entry.type == _PieceType.NORMAL
        }
        piece_to_id = {entry.piece: token_id for token_id, entry in enumerate(entries)}
        unk_id = self._normalizer.unk_id()
        segmenter = _Segmenter(
            scores, by_merging=trainer_spec.model_type == TrainerSpec.BPE
        )

        def encode_word(word: str) -> list[int]:
            token_ids = []
            for piece in segmenter.split(word):
                if piece in scores:
                    token_ids.append(piece_to_id[piece])
                elif trainer_spec.byte_fallback:
                    token_ids += [
                        piece_to_id[f"<0x{byte:02X}>"] for byte in piece.encode()
                    ]
                elif token_ids[-1:] != [unk_id]:
                    token_ids.append(unk_id)
            return token_ids

        id_list_type = pa.list_(pa.int32())
        return TokenCache(
            lambda words: pa.array(
                map(encode_word, to_object_array(words)), id_list_type
            )
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        def piece_to_bytes(entry) -> bytes:
            if entry.type == _PieceType.BYTE:
                return bytes.fromhex(entry.piece[3:5])
            if entry.type == _PieceType.UNKNOWN:
                return self._spec.trainer_spec.unk_surface.encode()
            return (
                b""
                if entry.type == _PieceType.CONTROL
                else entry.piece.replace(_SPACE, " ").encode()
            )

        return pa.array(map(piece_to_bytes, self._spec.pieces), pa.binary())


def encode_texts(
    docs_df: DataFrame, model: PieceModel, carry: PassthroughColumns = ("doc_id",)
) -> DataFrame:
    """Encode each row's full ``text`` as ``token_ids``, with a ``round_trip`` flag.

    ``round_trip`` is true if the ids decode to the original text. This holds unless the model
    normalizes the text, a character is out of vocabulary, or the text contains U+2581, which
    SentencePiece treats as a space. Null text gives null in both columns, and empty text gives no
    ids. There is no shuffle, so duplicate rows and null ids pass through unchanged.
    """
    model_bc = docs_df.sparkSession.sparkContext.broadcast(model)

    def encode_and_verify(texts: pa.Array) -> list:
        token_ids = model_bc.value.encode(texts)
        return [token_ids, pc.equal(model_bc.value.decode(token_ids), texts)]

    return map_texts(
        docs_df, encode_and_verify, "token_ids array<int>, round_trip boolean", carry
    )


def decode_ids(
    df: DataFrame, model: PieceModel, carry: PassthroughColumns = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` to ``text``, which is null if the array is null.

    Control tokens are skipped, null and out-of-vocabulary ids decode as the unknown piece, and
    byte pieces that are not valid UTF-8 decode as U+FFFD.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    schema = StructType(list(df.select(*carry).schema)).add("text", "string")

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_DECODE):
                *passthrough, token_ids = batch.slice(start, _ROWS_PER_DECODE).columns
                yield pa.record_batch(
                    [*passthrough, model_bc.value.decode(token_ids)], names=schema.names
                )

    return map_batches(df.select(*carry, "token_ids"), decode_batches, schema)
