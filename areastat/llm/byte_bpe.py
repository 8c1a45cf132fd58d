"""Byte-level BPE tokenisation from a merge-rank file, using sentencepiece.

Both byte-level BPE and sentencepiece repeatedly merge the highest-priority adjacent pair, so the ranks can be
converted to a sentencepiece BPE model: each byte maps to a printable character, each token becomes a piece scored
by its negative rank, and normalisation is disabled. Pre-tokens are encoded independently, and decoding inverts the
byte mapping.
"""

import base64
import struct
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from areastat.llm.frames import broadcast, with_python_columns
from areastat.llm.tokens import (
    ID_TYPE,
    WordCachingEncoder,
    gather_and_concat,
    is_one_word,
    serialise_ids,
    with_token_ids,
)
from areastat.llm.words import sizes_to_offsets

# Pre-tokenisation pattern for byte-level vocabularies: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to the Latin letters U+0100 to U+01FF, which have no special meaning in sentencepiece.
_BYTE_TO_CODEPOINT = list(range(0x100, 0x200))
_CODEPOINT_TO_BYTE = {
    codepoint: byte for byte, codepoint in enumerate(_BYTE_TO_CODEPOINT)
}

# Field numbers and enum values from the sentencepiece protobuf schema, one line per message.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _UNKNOWN_ID, _BPE = 3, 40, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialised BPE model with ranks as token ids. Ranks must be contiguous from 0 and cover every byte."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("The ranks must run from 0 without gaps.")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("Every single byte must be a token.")
    sorted_tokens = sorted(ranks, key=ranks.get)
    pieces = [
        _encode_protobuf_field(_PIECE, _token_to_piece(token))
        + _encode_protobuf_field(_SCORE, -float(rank))
        for rank, token in enumerate(sorted_tokens)
    ]
    # The format requires an unknown piece. It takes the last id and is never emitted.
    pieces.append(
        _encode_protobuf_field(_PIECE, "<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _UNKNOWN)
    )
    trainer_spec = _encode_protobuf_field(_MODEL_TYPE, _BPE) + _encode_protobuf_field(
        _UNKNOWN_ID, len(ranks)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer_spec = _encode_protobuf_field(_NAME, "identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in disabled_flags
    )
    serialised_pieces = b"".join(
        _encode_protobuf_field(_PIECES, piece) for piece in pieces
    )
    return (
        serialised_pieces
        + _encode_protobuf_field(_TRAINER_SPEC, trainer_spec)
        + _encode_protobuf_field(_NORMALIZER_SPEC, normalizer_spec)
    )


def encode(documents: DataFrame, model: bytes) -> DataFrame:
    """Tokenise documents, adding ``ids`` (see :mod:`areastat.llm.tokens`) and ``n_tokens`` without a shuffle.

    No special tokens are used. Null or empty text produces no ids, long text is not truncated, and duplicate rows
    are each encoded. Other columns are preserved, including nulls, unless they share a name with an output column.
    """
    encoded = with_token_ids(documents, WordCachingEncoder(_LazyCodec(model).encode))
    return encoded.withColumn(
        "n_tokens", F.expr(f"octet_length(ids) div {ID_TYPE.itemsize}")
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The output is binary because a token sequence may end mid-character. Null ids decode to empty bytes. The result
    is null if an id is out of vocabulary or the byte length of ``ids`` is not a multiple of four.
    """
    codec = broadcast(encoded.sparkSession, _LazyCodec(model))
    return with_python_columns(
        encoded,
        lambda ids: {"decoded": codec.value.decode(ids)},
        "decoded binary",
        "ids",
    )


class _LazyCodec:
    """An encoder and decoder that loads its serialised model on first use."""

    def __init__(self, model: bytes):
        self._model = model

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ids(self) -> dict[str, int]:
        return {
            self._processor.id_to_piece(rank): rank
            for rank in range(self._processor.unk_id())
        }

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        return pa.array(
            [
                piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                for piece in self._ids
            ]
        )

    @cached_property
    def _splitter(self) -> Split:
        # This regex engine uses the same Unicode tables as tiktoken; the regex module also matches newer letters.
        return Split(Regex(SPLIT_PATTERN), "isolated")

    def encode(self, words: Sequence[bytes]) -> list[bytes]:
        pre_tokens = list(map(self._pre_tokens, words))
        pieces = list(map(_token_to_piece, chain.from_iterable(pre_tokens)))
        merged_ids = self._processor.encode(pieces, num_threads=1)
        # A pre-token found in the vocabulary is emitted as one token, even if no merge sequence produces it.
        ids = (
            serialise_ids([self._ids[piece]] if piece in self._ids else piece_ids)
            for piece, piece_ids in zip(pieces, merged_ids)
        )
        return [
            b"".join(islice(ids, len(word_pre_tokens)))
            for word_pre_tokens in pre_tokens
        ]

    def _pre_tokens(self, word: bytes) -> tuple[bytes, ...]:
        text = word.decode(errors="replace")
        if is_one_word(text):
            return (word,)
        return tuple(
            match.encode() for match, _ in self._splitter.pre_tokenize_str(text)
        )

    def decode(self, rows: Sequence[bytes]) -> list[bytes | None]:
        ids = [
            np.frombuffer(row, ID_TYPE, len(row) // ID_TYPE.itemsize) for row in rows
        ]
        valid_mask = [
            token_ids.nbytes == len(row)
            and token_ids.max(initial=0) < len(self._tokens)
            for token_ids, row in zip(ids, rows)
        ]
        clipped_ids = np.minimum(np.concatenate(ids), len(self._tokens) - 1)
        decoded = gather_and_concat(
            self._tokens, clipped_ids, sizes_to_offsets(list(map(len, ids)))
        )
        return [
            data if is_valid else None
            for data, is_valid in zip(decoded.to_pylist(), valid_mask)
        ]


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)


def _encode_protobuf_field(
    field_number: int, value: int | float | str | bytes
) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
