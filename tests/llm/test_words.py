import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from areastat.llm.words import Words, chain, rolling_reduce, totals

TEXTS = st.lists(
    st.lists(st.sampled_from([b"a", b"\0", b"12345678", b" ", b"\n", b"\xc2\xa0"])).map(
        b"".join
    )
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    words = Words(texts)
    starts, _ = words.windows(width)
    ngrams = [
        tuple(tokens[start : start + width])
        for tokens in map(bytes.split, texts)
        for start in range(len(tokens) - width + 1)
    ]
    hashes = rolling_reduce(words.hashes(), width, chain)[starts].tolist()
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_empty_groups_sum_to_zero_at_any_position():
    assert totals(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]
