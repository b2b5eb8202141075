"""Tokenize documents and pack them into training sequences using Harmonic bin packing.

As in Lee and Lee (1985), a piece is in size class ``k`` if ``k`` pieces of its length fit in a
sequence but ``k + 1`` do not, and a sequence of that class holds exactly ``k`` pieces. Documents
are split and classified independently, so each task streams its own partition without a shuffle.
"""

import math
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import AddedToken, Tokenizer

from callgauge.llm.tasks import Batches, iter_chunks, map_batches, valid_text
from callgauge.llm.words import (
    TokenCache,
    TokenizedTexts,
    to_list_array,
    to_object_array,
)

# Delimiter with a dedicated token id, so many words can be tokenized in one call and then split.
_WORD_END = "\t"

_ID_BYTES = 4
_CACHE_BYTES = 32 << 20
_SEQUENCES_PER_BATCH = 256
_SEQUENCES_PER_PARTITION = 2**32

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("token_ids", pa.binary())]
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


@dataclass
class TextEncoder:
    """Encodes texts using a ``tokenizers`` definition and an end-of-document token id.

    Set ``by_word`` if the tokenizer discards whitespace. Each distinct word is then tokenized once
    and cached, which produces the same ids several times faster than tokenizing full texts.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "TextEncoder":
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids followed by ``end_id``, as little-endian uint32 bytes."""
        if self.by_word:
            words = TokenizedTexts(texts)
            encoded = to_object_array(
                self._cache.encode(words.distinct, words.codes, words.offsets)
            )
        else:
            encoded = _tokenize_texts(
                self._tokenizer, to_object_array(texts.fill_null("")).tolist()
            )
        end_bytes = self.end_id.to_bytes(_ID_BYTES, "little")
        return [np.asarray(ids, "<u4").tobytes() + end_bytes for ids in encoded]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so extra threads would only increase memory usage.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.by_word:
            tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
        return tokenizer

    @cached_property
    def _cache(self) -> TokenCache:
        # Avoid a reference cycle with the encoder: it would keep worker caches alive after the job.
        return TokenCache(partial(_tokenize_words, self._tokenizer), _CACHE_BYTES)


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs sequences of ``capacity`` tokens, targeting a padding ratio of at most ``max_padding``.

    Standard Harmonic packing can leave half of a sequence empty. To avoid this, a document that
    would waste more than ``max_padding`` of its slot is split to fill a slot of the next size class
    exactly, and the remainder falls into a much higher class. With ``max_padding=0.5``, only
    documents longer than ``capacity`` are split.
    """

    capacity: int = 4096
    max_padding: float = 0.03

    def __post_init__(self):
        if self.capacity < 1 or not 0 < self.max_padding < 1:
            raise ValueError(
                "the capacity must be positive, and max_padding between 0 and 1"
            )

    @property
    def last_class(self) -> int:
        """The size class for pieces short enough to be packed with next-fit."""
        return math.ceil(1 / self.max_padding)

    def size_class(self, length: int) -> int:
        return min(self.capacity // length, self.last_class)

    def cut(self, doc_id: int | None, token_ids: bytes) -> Iterator[Piece]:
        start, doc_tokens = 0, len(token_ids) // _ID_BYTES
        while start < doc_tokens:
            length = min(doc_tokens - start, self.capacity)
            slots = self.size_class(length)
            if slots < self.last_class and slots * length < self.capacity * (
                1 - self.max_padding
            ):
                length = self.capacity // (slots + 1)
            piece_token_ids = token_ids[
                start * _ID_BYTES : (start + length) * _ID_BYTES
            ]
            yield Piece(doc_id, start, length, doc_tokens, piece_token_ids)
            start += length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield sequences as they fill up, keeping at most one open sequence per size class."""
        open_sequences = defaultdict(list)
        last_class_tokens = 0
        for piece in pieces:
            slots = self.size_class(piece.length)
            if slots == self.last_class:
                if last_class_tokens + piece.length > self.capacity:
                    yield open_sequences.pop(slots)
                    last_class_tokens = 0
                last_class_tokens += piece.length
            open_sequences[slots].append(piece)
            if len(open_sequences[slots]) == slots < self.last_class:
                yield open_sequences.pop(slots)
        yield from self._first_fit(chain.from_iterable(open_sequences.values()))

    def _first_fit(self, pieces: Iterable[Piece]) -> list[list[Piece]]:
        """Repack the pieces of the remaining open sequences using first-fit decreasing."""
        sequences, space = [], []
        for piece in sorted(pieces, key=lambda piece: -piece.length):
            index = next(
                (i for i, free in enumerate(space) if free >= piece.length), len(space)
            )
            if index == len(space):
                sequences.append([])
                space.append(self.capacity)
            sequences[index].append(piece)
            space[index] -= piece.length
        return sequences


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, packer: HarmonicPacker = HarmonicPacker()
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are ``doc_id, start, length, doc_tokens, sequence_id, offset, token_ids``.
    ``start`` and ``offset`` are the piece's zero-based positions in its document and its sequence.
    ``token_ids`` holds little-endian uint32 values. Every token belongs to exactly one piece: a
    null or empty text yields only the end token, and duplicate rows and rows with a null id are
    packed like any other. Sequence ids are unique but not consecutive.

    Each sequence is built from a single partition, so a task retried on the same files produces
    the same sequences. Write shuffled input to files first to get this guarantee.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def pack_partition(batches: Batches) -> Batches:
        chunks = iter_chunks(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        first_id = first_chunk["partition"][0].as_py() * _SEQUENCES_PER_PARTITION
        pieces = (
            piece
            for chunk in chain([first_chunk], chunks)
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder_bc.value.encode(chunk[2])
            )
            for piece in packer.cut(doc_id, ids)
        )
        for sequences in batched(
            enumerate(packer.fill(pieces), first_id), _SEQUENCES_PER_BATCH
        ):
            yield pa.record_batch(
                list(zip(*_iter_piece_rows(sequences))), schema=_PIECE_SCHEMA
            )

    rows = docs.select(spark_partition_id().alias("partition"), "doc_id", valid_text())
    return map_batches(rows, pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def _tokenize_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _tokenize_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    lines = [
        _WORD_END.join(batch) + _WORD_END
        for batch in batched(to_object_array(words), 64)
    ]
    ids = np.fromiter(chain.from_iterable(_tokenize_texts(tokenizer, lines)), np.int32)
    is_delimiter = ids == tokenizer.token_to_id(_WORD_END)
    return to_list_array(
        ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
    )


def _iter_piece_rows(sequences: Iterable[tuple[int, list[Piece]]]) -> Iterator[tuple]:
    for sequence_id, pieces in sequences:
        offset = 0
        for doc_id, start, length, doc_tokens, token_ids in pieces:
            yield doc_id, start, length, doc_tokens, sequence_id, offset, token_ids
            offset += length
