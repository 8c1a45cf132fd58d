"""Substring deduplication: remove long passages found in an earlier document, using relative Lempel-Ziv (RLZ) parsing.

The corpus serves as its own RLZ reference. It is split into content-defined blocks: a window's *anchor* (minimizer)
is the minimum hash of its word n-grams, and consecutive windows with the same anchor form a block. Equal windows have
equal anchors, so a block whose anchor occurs in only one document cannot match, and most of the corpus is filtered out
at the cost of one narrow row per block. The remaining blocks are deduplicated, extracted from their earliest document
and joined to the later documents that may match them. Each document is then factorized against its reference blocks
(:mod:`areastat.llm.rlz`), and the factors are removed.

A passage shared by millions of documents costs one block per document; documents are never compared pairwise.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.llm import rlz
from areastat.llm.frames import (
    nest_rows,
    drop_materialised,
    to_list_array,
    materialise,
    unnest_rows,
    with_python_columns,
)
from areastat.llm.words import (
    Words,
    sizes_to_offsets,
    chain,
    sizes_to_group_ids,
    concat_ranges,
    rolling_reduce,
    totals,
)

WINDOW_WORDS = 50

_RESULT_SCHEMA = """text string, n_words long, n_removed long,
    duplicate_spans array<struct<start: long, length: long, source_doc_id: long, source_start: long>>"""


def remove_repeated_passages(
    documents: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every window of ``width`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalisation. Matching always uses the
    original texts. ``text`` is replaced by the remaining text, with its whitespace preserved. Adds ``n_words`` (before
    removal), ``n_removed`` and the disjoint ``duplicate_spans``, each pointing to an earlier occurrence. Offsets and
    lengths are in words.

    Null, empty and short texts are unchanged, and long texts are not truncated. Repetition within a document, or
    between rows with the same id, is not removed. Rows with a null id are neither changed nor used as a source. Each
    input row yields one output row, and other columns pass through unless they share a name with an output column.
    """
    doc_id = F.col("doc_id").cast("long")
    references = _find_reference_blocks(
        documents.select(doc_id, "text").where("doc_id IS NOT NULL"), width
    )
    rows = nest_rows(documents, doc_id=doc_id).join(references, "doc_id", "left")
    parsed = with_python_columns(
        rows,
        lambda texts, blocks: _deduplicate_texts(texts, blocks, width),
        _RESULT_SCHEMA,
        "row.text",
        "blocks",
    )
    deduplicated = parsed.withColumn("text", F.coalesce("text", "row.text"))
    return unnest_rows(deduplicated, "text", "n_words", "n_removed", "duplicate_spans")


def _find_reference_blocks(texts: DataFrame, width: int) -> DataFrame:
    """Return, per ``doc_id``, the earlier documents' ``blocks`` covering its duplicate windows (at most two per window)."""

    def fingerprint_blocks(batch: Sequence[bytes]) -> dict:
        blocks = _Blocks(batch, width)
        return {
            "blocks": to_list_array(
                blocks.text_bounds(),
                {"anchor": blocks.anchors, "digest": blocks.digests},
            )
        }

    fingerprinted = with_python_columns(
        texts, fingerprint_blocks, "blocks array<struct<anchor: long, digest: long>>"
    )
    occurrences = materialise(
        fingerprinted.select("doc_id", F.inline("blocks")), "occurrences"
    )
    anchors = occurrences.groupBy("anchor").agg(
        F.expr("min(doc_id) < max(doc_id) AS is_shared"),
        F.expr("min(digest) < max(digest) AS varies"),
    )
    shared_anchors = materialise(anchors.where("is_shared"), "anchors")
    candidates = materialise(
        occurrences.join(shared_anchors, "anchor").select("doc_id", "digest", "varies"),
        "holders",
    )
    drop_materialised(occurrences, shared_anchors)
    blocks = _extract_blocks(texts, candidates, width)

    # A later occurrence of a block needs only that block as a reference. The first occurrence may still share windows
    # with a different block that has the same anchor, and then needs the earliest block containing each such window.
    windows = blocks.select(
        "source", "digest", F.explode("windows").alias("window")
    ).hint("merge")
    window_sources = windows.groupBy("window").agg(
        F.min("source").alias("first"),
        F.max("source").alias("last"),
        F.min_by("digest", "source").alias("needed"),
    )
    duplicate_windows = materialise(window_sources.where("first < last"), "windows")
    overlaps = windows.join(duplicate_windows, "window").where("first < source")
    required_blocks = materialise(
        candidates.select("doc_id", "digest")
        .union(overlaps.select("source", "needed"))
        .distinct(),
        "needs",
    )
    drop_materialised(candidates, duplicate_windows)
    return (
        required_blocks.join(blocks, "digest")
        .where("source < doc_id")
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("source", "version", "start", "length", "words")
                )
            ).alias("blocks")
        )
    )


def _extract_blocks(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Extract each distinct block in ``candidates`` from its earliest document.

    Window hashes are included only for blocks that share their anchor with a different block.
    """
    digests_by_doc = (
        candidates.groupBy("digest", "varies")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(
            F.expr("collect_list(digest) AS digests"),
            F.expr("collect_list(digest) FILTER (WHERE varies) AS varied"),
        )
    )

    def extract_batch(
        batch: Sequence[bytes], digests: pa.ListArray, variant_digests: pa.ListArray
    ) -> dict:
        blocks = _Blocks(batch, width)
        selected = np.flatnonzero(blocks.listed_in(digests))
        selected = np.sort(
            selected[np.unique(blocks.keys[selected], return_index=True)[1]]
        )
        first_window = blocks.first_windows[selected]
        n_windows = blocks.n_windows[selected]
        first_word = blocks.first_words[selected]
        length = n_windows + width - 1
        words = blocks.words
        byte_ranges = zip(
            words.starts[first_word].tolist(),
            words.ends[first_word + length - 1].tolist(),
        )
        n_output_windows = n_windows * blocks.listed_in(variant_digests)[selected]
        fields = {
            "digest": blocks.digests[selected],
            "start": first_word - words.bounds[blocks.texts[selected]],
            "length": length,
            "words": pa.array(
                [words.data[start:end] for start, end in byte_ranges], pa.binary()
            ),
            "windows": to_list_array(
                sizes_to_offsets(n_output_windows),
                blocks.windows[concat_ranges(first_window, n_output_windows)],
            ),
        }
        return {
            "blocks": to_list_array(
                np.searchsorted(selected, blocks.text_bounds()), fields
            )
        }

    schema = "blocks array<struct<digest: long, start: long, length: long, words: binary, windows: array<long>>>"
    sources = texts.join(digests_by_doc, "doc_id").dropDuplicates(["doc_id", "text"])
    blocks = with_python_columns(
        sources, extract_batch, schema, "text", "digests", "varied"
    )
    # The version distinguishes different texts with the same id, whose blocks must not be merged.
    versioned = blocks.selectExpr(
        "doc_id AS source", "xxhash64(text) AS version", "blocks"
    )
    return materialise(
        versioned.selectExpr("source", "version", "inline(blocks)"), "blocks"
    )


class _Blocks:
    """The content-defined blocks of a batch of texts.

    A block's digest is the sum of its window hashes; its key is the digest plus the index of its text.
    """

    def __init__(self, texts: Sequence[bytes], width: int):
        self.words = Words(texts)
        hashes = self.words.hashes()
        ngram_size = max(1, width // 3)
        starts, text_ids = self.words.windows(width)
        anchors = rolling_reduce(
            rolling_reduce(hashes, ngram_size, chain),
            width - ngram_size + 1,
            np.minimum,
        )[starts].view(np.int64)
        self.windows = rolling_reduce(hashes, width, chain)[starts].view(np.int64)

        run_starts = np.flatnonzero(
            (np.diff(text_ids, prepend=-1) != 0) | (anchors != np.roll(anchors, 1))
        )
        # Only repetitive text produces a long run of the same anchor; split such a run into several blocks.
        blocks_per_run = -(-np.diff(run_starts, append=len(starts)) // width)
        self.first_windows = np.repeat(
            run_starts, blocks_per_run
        ) + width * concat_ranges(np.zeros_like(blocks_per_run), blocks_per_run)
        self.n_windows = np.diff(self.first_windows, append=len(starts))
        self.first_words, self.texts = (
            starts[self.first_windows],
            text_ids[self.first_windows],
        )
        self.anchors = anchors[self.first_windows]
        self.digests = totals(self.windows, sizes_to_offsets(self.n_windows))
        self.keys = self.digests + self.texts

    def text_bounds(self) -> np.ndarray:
        """Return the offset of each text's first block, followed by the total block count."""
        return np.searchsorted(self.texts, np.arange(len(self.words.bounds)))

    def listed_in(self, digests: pa.ListArray) -> np.ndarray:
        """Return a mask of the blocks whose digest is in their own text's list of ``digests``."""
        lookup_keys = digests.flatten().to_numpy() + sizes_to_group_ids(
            digests.value_lengths().to_numpy()
        )
        return np.isin(self.keys, lookup_keys)


class _Passage(NamedTuple):
    source: int
    start: int
    parts: list[bytes]


def _merge_overlapping_blocks(blocks: Sequence[dict]) -> list[_Passage]:
    """Merge sorted blocks that overlap in their source text, so that a single factor can span them."""
    passages: list[_Passage] = []
    source_key, end = None, 0
    for block in blocks:
        overlap = end - block["start"]
        if source_key != (block["source"], block["version"]) or overlap < 0:
            source_key = (block["source"], block["version"])
            end = 0
            passages.append(_Passage(block["source"], block["start"], [block["words"]]))
        elif overlap < block["length"]:
            passages[-1].parts.append(block["words"].split(None, overlap)[-1])
        end = max(end, block["start"] + block["length"])
    return passages


def _deduplicate_texts(
    texts: Sequence[bytes], blocks: pa.ListArray, width: int
) -> dict:
    """Compute the output columns for a batch of texts and their reference blocks. ``text`` is null if unchanged."""
    passages = {
        row: _merge_overlapping_blocks(row_blocks)
        for row, row_blocks in enumerate(blocks.to_pylist())
        if row_blocks
    }
    targets = rlz.hash_texts([texts[row] for row in passages], width)
    references = iter(
        rlz.hash_texts(
            [
                b" ".join(passage.parts)
                for row_passages in passages.values()
                for passage in row_passages
            ],
            width,
        )
    )
    spans: list[list[tuple]] = [[] for _ in texts]
    for (row, row_passages), target in zip(passages.items(), targets):
        end = 0
        for factor in rlz.factorize(
            target, [next(references) for _ in row_passages], width
        ):
            start, passage = max(factor.start, end), row_passages[factor.reference]
            end = factor.start + factor.length
            source_start = passage.start + factor.reference_start + start - factor.start
            spans[row].append((start, end - start, passage.source, source_start))
    words = Words(texts)
    deduplicated = [
        b"".join(_iter_text_outside_spans(words, row, row_spans)) if row_spans else None
        for row, row_spans in enumerate(spans)
    ]
    return {
        "text": pa.array(deduplicated, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": [sum(span[1] for span in row_spans) for row_spans in spans],
        "duplicate_spans": spans,
    }


def _iter_text_outside_spans(
    words: Words, row: int, spans: Sequence[tuple]
) -> Iterator[bytes]:
    """Yield the segments of a text outside ``spans``. The whitespace following a removed word is removed too."""
    position = words.text_starts[row]
    text_end = words.text_starts[row + 1] - 1
    word_starts = np.append(
        words.starts[words.bounds[row] : words.bounds[row + 1]], text_end
    )
    for start, length, *_ in spans:
        yield words.data[position : word_starts[start]]
        position = word_starts[start + length]
    yield words.data[position:text_end]
