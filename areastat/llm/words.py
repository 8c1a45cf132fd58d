"""Vectorized whitespace tokenization with numpy, and 64-bit hashing of words and n-grams."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: Iterable[int]) -> bytes:
    """Build a 256-entry membership lookup table for :func:`in_class`."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


def in_class(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to the class defined by ``table``."""
    return np.frombuffer(data.translate(table), bool)


_WORD_BYTES = byte_class(set(range(256)) - set(WHITE_SPACE))


class Words:
    """A batch of texts tokenized on ASCII whitespace, with words indexed across the whole batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``.
    In ``data``, text ``t`` starts at ``text_starts[t]`` and is followed by a line feed.
    """

    def __init__(self, texts: Sequence[bytes]):
        # Pad the buffer so that an eight-byte read is in bounds at any position of a text.
        self.data = b"\n".join([*texts, b" " * 8])
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        edges = np.flatnonzero(np.diff(in_class(self.data, _WORD_BYTES), prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, using only its first ``max_bytes`` bytes if given."""
        lengths = self.ends - self.starts
        if max_bytes is not None:
            lengths = np.minimum(lengths, max_bytes)
        hash_sums = mix64(self._eight_bytes(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunks)
        offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunks = self._eight_bytes(
            self.starts[word_ids] + offsets, lengths[word_ids] - offsets
        )
        hash_sums[long_words] += np.add.reduceat(
            mix64(chunks ^ mix64(offsets)), sizes_to_offsets(extra_chunks)[:-1]
        )
        return chain(hash_sums, lengths.astype(np.uint64))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every ``width``-word window within a single text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], window_counts), sizes_to_group_ids(
            window_counts
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _GOLDEN + second)


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each window of ``width`` values by doubling: ``chain`` gives a rolling hash, ``np.minimum`` a rolling min."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element in consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive bounds. Empty segments sum to zero, and hash sums wrap on overflow."""
    sums = np.zeros(len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[non_empty], dtype=sums.dtype
    )
    return sums
