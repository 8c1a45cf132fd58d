"""Encode texts as token ids, with a word cache to avoid tokenizing the same word repeatedly.

Ids are serialised as one binary value per text, as little-endian uint32, matching the format of training shards.
Decode them with ``numpy.frombuffer(ids, "<u4")``.
"""

import os
import struct
from collections.abc import Callable, Sequence
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from areastat.llm.frames import broadcast, with_python_columns
from areastat.llm.words import sizes_to_offsets, byte_class, in_class

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 400_000

_MAX_CACHED_WORD_LENGTH = 32
# Leading bytes of characters that cannot be whitespace. In UTF-8, non-ASCII whitespace starts with one of the four
# excluded bytes.
_NON_WHITESPACE_BYTES = byte_class(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
_LETTERS = byte_class(ascii_letters.encode())
_TRAILING_PUNCTUATION = byte_class(b'\n.,;:!?)"#$%&*')

EncodeFn = Callable[[Sequence[bytes]], Sequence[bytes]]


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def with_token_ids(documents: DataFrame, encode: EncodeFn) -> DataFrame:
    """Add the ``ids`` column. The encoder is broadcast, so executors need no vocabulary file and reuse it across tasks."""
    broadcast_encoder = broadcast(documents.sparkSession, encode)
    return with_python_columns(
        documents,
        lambda texts: {"ids": broadcast_encoder.value(texts)},
        "ids binary",
        slice_bytes=2 << 20,
    )


def serialise_ids(ids: Sequence[int]) -> bytes:
    """Serialise token ids as little-endian uint32."""
    return struct.pack(f"<{len(ids)}I", *ids)


def split_bytes(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.BinaryArray:
    """Return the slices of ``data`` between consecutive offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def gather_and_concat(
    values: pa.BinaryArray, indices: np.ndarray | pa.Array, group_offsets: np.ndarray
) -> pa.BinaryArray:
    """Gather ``values`` at ``indices`` and concatenate the results between consecutive ``group_offsets``."""
    _, byte_offsets, data = values.take(indices).buffers()
    return split_bytes(data, np.frombuffer(byte_offsets, np.int32)[group_offsets])


def word_boundary_mask(data: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking where byte-level BPE starts a token in any context.

    These are a space before a word, and a punctuation mark or line feed after a letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & in_class(
        data, _NON_WHITESPACE_BYTES
    )[1:]
    is_boundary[1:-1] |= (
        in_class(data, _LETTERS)[:-1] & in_class(data, _TRAILING_PUNCTUATION)[1:]
    )
    return is_boundary


def is_one_word(text: str) -> bool:
    """Return whether ``text`` is only letters after an optional space: a single pre-token that needs no regex split."""
    return text.removeprefix(" ").isalpha()


class WordCachingEncoder:
    """A caching wrapper for a byte-level BPE encoder that splits texts into words and encodes only cache misses."""

    def __init__(self, encode: EncodeFn, remembered_words: int = WORD_CACHE_SIZE):
        self._encode = encode
        self._capacity = remembered_words
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: Sequence[bytes]) -> pa.BinaryArray:
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = word_boundary_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_bytes(data, word_offsets).dictionary_encode()
        ids = pa.array(
            self._recall(words.dictionary.to_numpy(zero_copy_only=False)), pa.binary()
        )
        return gather_and_concat(
            ids, words.indices, np.searchsorted(word_offsets, text_offsets)
        )

    def _recall(self, words: np.ndarray) -> np.ndarray:
        if len(self._known) > self._capacity:
            # Evict the newest entries: frequent words appear early, so older entries are more likely to be reused.
            for _ in range(len(self._known) - self._capacity * 3 // 4):
                self._known.popitem()
        ids = np.fromiter(map(self._known.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(ids, None))
        ids[misses] = self._encode(words[misses].tolist())
        self._known.update(
            entry
            for entry in zip(words[misses], ids[misses])
            if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
        )
        return ids
