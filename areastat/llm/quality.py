"""Document quality filtering with a conditional random field (CRF) that labels lines as content or boilerplate.

Menus, banners and other boilerplate tend to span consecutive lines, so lines are classified in context: Viterbi
decoding finds the most likely label sequence for each document. A document is kept if enough of its words are in
content lines and it passes two base rules: it has at least ten words, and at most 20% are in repeated phrases.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import batched
from string import ascii_uppercase, digits

import numpy as np
from pyspark.sql import DataFrame

from areastat.llm.crf import LinearChainCrf, fit_linear_chain_crf
from areastat.llm.frames import to_list_array, with_python_columns
from areastat.llm.training import SampleLimit, sample_labelled_documents
from areastat.llm.words import (
    WHITE_SPACE,
    Words,
    sizes_to_offsets,
    byte_class,
    chain,
    in_class,
    sizes_to_group_ids,
    concat_ranges,
    rolling_reduce,
    totals,
)

CONTENT, BOILERPLATE = 0, 1
MIN_WORDS = 10
PHRASE_WORDS = 5
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
TRAINING_SAMPLE_LIMIT = SampleLimit(documents=1500, text_bytes=8 << 20)

_TEMPLATE_DOCUMENTS = 5
_TEXT_BATCH_SIZE = 256
_SYMBOLS = byte_class(b"#*$%&|<>")
_EXCLAMATIONS = byte_class(b"!")
_CAPITALS = byte_class(ascii_uppercase.encode())
_DIGITS = byte_class(digits.encode())
# Exclude UTF-8 continuation bytes (0x80 to 0xBF) so that each character is counted once.
_WORD_CHARACTERS = byte_class(
    set(range(256)) - set(range(0x80, 0xC0)) - set(WHITE_SPACE)
)
_SENTENCE_ENDS = list(b'.?!"')

_ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, boilerplate_lines array<long>"""


def fit_line_model(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit = TRAINING_SAMPLE_LIMIT
) -> LinearChainCrf:
    """Train the line CRF on a sample, capped by ``limit``, of documents whose ``quality`` in ``labels`` is 0 or 1.

    All lines of a low-quality document are labelled boilerplate. Lines of a high-quality document are labelled
    content, unless they duplicate an earlier line or appear in several distinct texts. Without labels, the model
    classifies every line as content.
    """
    sample = sample_labelled_documents(documents, labels, "quality", limit)
    label_by_text = dict(zip(sample["text"].to_pylist(), sample["label"].to_pylist()))
    batches = [
        (lines.features(), lines.counts, lines.is_repeat, np.array(lines.texts, object))
        for lines in map(
            _LineMetrics, list(batched(label_by_text, _TEXT_BATCH_SIZE)) or [()]
        )
    ]
    features, line_counts, is_repeat, line_texts = map(np.concatenate, zip(*batches))
    doc_frequencies = Counter(line_texts[~is_repeat])
    is_template = np.array(
        [doc_frequencies[line] >= _TEMPLATE_DOCUMENTS for line in line_texts], bool
    )
    is_content = (
        np.repeat(np.array(list(label_by_text.values()), bool), line_counts)
        & ~is_repeat
        & ~is_template
    )
    return fit_linear_chain_crf(
        features, np.where(is_content, CONTENT, BOILERPLATE), line_counts
    )


def assess_quality(
    documents: DataFrame,
    model: LinearChainCrf,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Add quality metrics and a filter decision per document, without a shuffle. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars`` (characters in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    * ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``, the number of words in 5-grams that occur more than once;
    * ``base_failed``, ``content_share`` and ``kept``; the ``min_content_share`` threshold is inclusive;
    * ``boilerplate_lines``, as zero-based line numbers. Blank lines are numbered but not labelled.

    Null or empty texts have no words and fail the base rules. Long texts are not truncated, and each row is assessed
    independently, including duplicates. Other columns are preserved, including nulls, unless their names collide
    with an output column.
    """

    def assess_batch(texts: Sequence[bytes]) -> dict:
        lines = _LineMetrics(texts)
        is_content = model.viterbi(lines.features(), lines.counts) == CONTENT
        n_words = lines.words.counts
        n_repeated = totals(lines.repeated_words, lines.bounds)
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEATED_PERCENT * n_words
        )
        content_share = totals(
            lines.word_counts * is_content, lines.bounds
        ) / np.maximum(n_words, 1)
        return {
            "n_words": n_words,
            "word_chars": totals(lines.characters, lines.bounds),
            "n_symbols": totals(lines.symbols, lines.bounds),
            "n_dup_lines": totals(lines.is_repeat, lines.bounds),
            "n_repeat_words": n_repeated,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= min_content_share),
            "content_share": content_share,
            "boilerplate_lines": to_list_array(
                sizes_to_offsets(totals(~is_content, lines.bounds)),
                lines.numbers[~is_content],
            ),
        }

    return with_python_columns(documents, assess_batch, _ASSESSMENT_SCHEMA)


class _LineMetrics:
    """Metrics for each non-blank line in a batch. The lines of text ``t`` are ``bounds[t]:bounds[t + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.words = Words(texts)
        lines_per_text = [
            [(n, line) for n, line in enumerate(text.split(b"\n")) if line.strip()]
            for text in texts
        ]
        self.counts = np.array([len(lines) for lines in lines_per_text], np.int64)
        self.bounds = sizes_to_offsets(self.counts)
        self.texts = [line for lines in lines_per_text for _, line in lines]
        self.numbers = np.array(
            [number for lines in lines_per_text for number, _ in lines], np.int64
        )
        first_seen: dict[tuple[int, bytes], int] = {}
        keys = enumerate(zip(sizes_to_group_ids(self.counts).tolist(), self.texts))
        self.is_repeat = np.array(
            [first_seen.setdefault(key, index) != index for index, key in keys], bool
        )

        line_ends = np.flatnonzero(
            np.frombuffer(self.words.data, np.uint8) == ord("\n")
        )
        self._word_bounds = np.union1d(
            np.searchsorted(self.words.starts, line_ends), [0]
        )
        self.word_counts = np.diff(self._word_bounds)
        self._hashes = self.words.hashes()
        self.repeated_words = totals(self._in_repeated_phrase(), self._word_bounds)
        self.characters, self.symbols = self._count(_WORD_CHARACTERS), self._count(
            _SYMBOLS
        )

    def features(self) -> np.ndarray:
        """Return one feature vector per line, with values scaled to approximately [0, 1]."""
        position = concat_ranges(np.zeros_like(self.counts), self.counts)
        n_lines = np.repeat(self.counts, self.counts)
        last_bytes = np.frombuffer(self.words.data, np.uint8)[
            self.words.ends[self._word_bounds[1:] - 1] - 1
        ]
        repeats_previous_word = self._hashes == np.roll(self._hashes, 1)
        repeats_previous_word[self._word_bounds[:-1]] = False
        return np.column_stack(
            [
                np.ones(len(position)),
                np.minimum(np.log(self.word_counts) / 4, 1),
                self.word_counts <= 3,
                np.sqrt(self.word_counts / np.repeat(self.words.counts, self.counts)),
                np.minimum(self.symbols / self.word_counts * 2, 1),
                np.minimum(self._count(_EXCLAMATIONS) / self.word_counts, 1),
                self._count(_CAPITALS) / np.maximum(self.characters, 1),
                self._count(_DIGITS) / np.maximum(self.characters, 1),
                np.isin(last_bytes, _SENTENCE_ENDS),
                self.is_repeat,
                self.repeated_words / self.word_counts,
                totals(repeats_previous_word, self._word_bounds) / self.word_counts,
                position == 0,
                position == n_lines - 1,
            ]
        )

    def _count(self, char_class: bytes) -> np.ndarray:
        byte_bounds = np.append(self.words.starts, len(self.words.data))[
            self._word_bounds
        ]
        return totals(in_class(self.words.data, char_class), byte_bounds)

    def _in_repeated_phrase(self) -> np.ndarray:
        starts, text_ids = self.words.windows(PHRASE_WORDS)
        phrase_hashes = chain(
            rolling_reduce(self._hashes, PHRASE_WORDS, chain)[starts],
            text_ids.astype(np.uint64),
        )
        order = np.argsort(phrase_hashes)
        duplicates = np.flatnonzero(np.diff(phrase_hashes[order]) == 0)
        mask = np.zeros(len(self._hashes), bool)
        mask[
            starts[order[np.concatenate([duplicates, duplicates + 1])], None]
            + np.arange(PHRASE_WORDS)
        ] = True
        return mask
