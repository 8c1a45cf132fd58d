"""Word-level relative Lempel-Ziv (RLZ) parsing of a text against reference passages.

The text is scanned from left to right. Wherever it matches a reference for at least one full window, the longest
match is emitted as a factor (Kuruppu et al., "Relative Lempel-Ziv compression of genomes", 2010). A greedy parse can
miss a match that starts inside a factor and extends past it, so the end of each factor is checked for such a match.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from areastat.llm.words import Words, chain, rolling_reduce


class HashedText(NamedTuple):
    """The hashes of a text's words and of each complete sliding window over them."""

    words: np.ndarray
    windows: np.ndarray


class Factor(NamedTuple):
    """A match of ``length`` words, at ``start`` in the text and ``reference_start`` in the reference."""

    start: int
    length: int
    reference: int
    reference_start: int


def hash_texts(texts: Sequence[bytes], width: int) -> list[HashedText]:
    """Hash the words and ``width``-word windows of each text, for use as parser input or as a reference."""
    words = Words(texts)
    word_hashes = words.hashes()
    window_hashes = rolling_reduce(word_hashes, width, chain)
    return [
        HashedText(
            word_hashes[start:end], window_hashes[start : max(start, end - width + 1)]
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def factorize(
    text: HashedText, references: Sequence[HashedText], width: int
) -> Iterator[Factor]:
    """Yield factors of at least ``width`` words that together cover every window found in a reference.

    Factors are yielded in order with strictly increasing end positions, and may overlap. Ties go to the earlier
    reference.
    """
    index = _build_window_index(references)
    window_hashes = text.windows.tolist()

    def find_first_factor(starts: range) -> Factor | None:
        for start in starts:
            if postings := index.get(window_hashes[start]):
                lengths = [
                    _common_prefix_length(
                        text.words[start:], references[ref_id].words[offset:]
                    )
                    for ref_id, offset in postings
                ]
                if (max_length := max(lengths)) >= width:
                    return Factor(
                        start, max_length, *postings[lengths.index(max_length)]
                    )
        return None

    factor = find_first_factor(range(len(window_hashes)))
    while factor:
        yield factor
        end = factor.start + factor.length
        boundary_starts = range(min(end, len(window_hashes) - 1), end - width, -1)
        factor = find_first_factor(boundary_starts) or find_first_factor(
            range(end + 1, len(window_hashes))
        )


def _build_window_index(
    references: Sequence[HashedText],
) -> dict[int, list[tuple[int, int]]]:
    """Build an inverted index from each window hash to the references containing it and its first offset in each."""
    index: dict[int, list[tuple[int, int]]] = {}
    for ref_id, reference in enumerate(references):
        for offset, window_hash in enumerate(reference.windows.tolist()):
            postings = index.setdefault(window_hash, [])
            if not postings or postings[-1][0] != ref_id:
                postings.append((ref_id, offset))
    return index


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    mismatches = left[: len(right)] != right[: len(left)]
    return int(mismatches.argmax()) if mismatches.any() else len(mismatches)
