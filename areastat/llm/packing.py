"""Pack documents into training sequences using hierarchical best-fit bin packing.

Only documents longer than a sequence are split. The pieces are hashed into partitions of bounded size, and each
partition is packed independently with best-fit decreasing. Bins that reach the fill threshold are final. The rest
are merged in a tree reduction: each level repacks the underfull bins of a few partitions, treating them as items.
"""

import json
import math
import re
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from areastat.llm.columns import let
from areastat.llm.frames import is_crowded, assign_row_ids, materialise, unnest_rows
from areastat.llm.tokens import (
    ID_TYPE,
    WordCachingEncoder,
    is_one_word,
    serialise_ids,
    with_token_ids,
)
from areastat.operators.joins import hint_join_by_size

SEQUENCE_TOKENS = 2048
PIECES_PER_PARTITION = 50_000
FILL_THRESHOLD = 0.98
FAN_IN = 4

# Matches special tokens such as <|endoftext|>, which stay intact when a text is split into words.
_SPECIAL_TOKEN_PATTERN = re.compile(r"<[\w|/]+>")
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def tokenize(
    documents: DataFrame, tokenizer_path: str | Path, eos_id: int = 0
) -> DataFrame:
    """Add token ``ids`` (see :mod:`areastat.llm.tokens`) using a ``tokenizers`` file, and append ``eos_id``.

    No other special tokens are added, so a null or empty text encodes to just ``eos_id``.
    """
    encoder = _LazyEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    encode = (
        WordCachingEncoder(encoder.encode_words)
        if encoder.is_byte_level()
        else encoder.encode_texts
    )
    return with_token_ids(documents, encode).withColumn(
        "ids", F.concat("ids", F.lit(serialise_ids([eos_id])))
    )


def split_into_pieces(encoded: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Split ``ids`` into rows of ``doc_id, piece, start, length, ids``, dropping all other columns.

    Each piece has ``capacity`` tokens, except a document's first piece, which holds any remainder. Null or empty
    ``ids`` produce no rows.
    """
    bytes_per_id = ID_TYPE.itemsize

    def split_ids(ids: Column) -> Column:
        def build_piece(stop: Column, index: Column) -> Column:
            start = F.greatest(stop - capacity, F.lit(0))
            length = F.least(stop, F.lit(capacity))
            piece_ids = F.substring(
                ids, start * bytes_per_id + 1, length * bytes_per_id
            )
            return F.struct(
                index.alias("piece"),
                start.alias("start"),
                length.alias("length"),
                piece_ids.alias("ids"),
            )

        n_tokens = F.floor(F.octet_length(ids) / bytes_per_id)
        return F.transform(
            F.array_remove(
                F.sequence(n_tokens % capacity, n_tokens, F.lit(capacity)), 0
            ),
            build_piece,
        )

    # Bind ids once to avoid copying a long document's tokens out of the row for every piece.
    return encoded.select("doc_id", F.inline(let(F.col("ids"), split_ids)))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PIECES_PER_PARTITION,
    fill_threshold: float = FILL_THRESHOLD,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row is assigned, including duplicates and rows with a null id; empty input produces empty output. Ties on
    length are broken by id and piece, so the result is independent of the input layout, unless skew from duplicate
    or null ids forces partitioning by row id. A null length is treated as 0, and a length above ``capacity`` raises
    an error. Other columns are preserved unless their names collide with an output column.
    """
    size = F.coalesce(F.col("length").cast("long"), F.lit(0))
    items = assign_row_ids(
        pieces, "pieces", size=size, item=F.struct("doc_id", "piece")
    )
    partitions = max(1, math.ceil(items.count() / partition_pieces))
    # Pack sizes only. The full rows carry large token payloads, so they are joined back at the end.
    partitioned = items.drop("row").withColumn(
        "partition", F.pmod(F.xxhash64("item"), F.lit(partitions))
    )
    if partitions > 1 and is_crowded(
        partitioned.groupBy("partition").count(), partition_pieces
    ):
        partitioned = partitioned.withColumn(
            "partition", F.pmod(F.xxhash64("number"), F.lit(partitions))
        )
    packed = materialise(_best_fit(partitioned, partitions, capacity), "placed")

    bins = packed.groupBy("partition", F.col("bin").alias("home")).agg(
        F.sum("size").alias("size")
    )
    moves = _tree_merge_bins(
        bins, partitions, capacity, fill_threshold * capacity, fan_in
    )
    assignments = packed.join(
        hint_join_by_size(moves, partitions), F.col("bin") == F.col("home"), "left"
    ).selectExpr(
        "number",
        "coalesce(target, bin) AS sequence_id",
        "offset + coalesce(shift, 0) AS offset",
    )
    return unnest_rows(items.join(assignments, "number"), "sequence_id", "offset")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _tree_merge_bins(
    bins: DataFrame, partitions: int, capacity: int, min_full_size: float, fan_in: int
) -> DataFrame:
    """Merge underfull bins and return each moved bin (``home``), its final bin (``target``) and offset (``shift``).

    A merged bin keeps the id of its first item. Best fit leaves at most one bin per partition half empty, and every
    merge requires such a bin, so there are at most ``partitions`` moves in total and ``fan_in`` per merge group.
    Best fit picks the first of equally sized bins, so only the first ``fan_in`` of each size are repacked and the
    rest pass to the next level unchanged. This is equivalent to repacking all bins, but processes at most
    ``fan_in * capacity`` per group.
    """
    moves = bins.limit(0).selectExpr("home", "home AS target", "size AS shift")
    items = bins.withColumnRenamed("home", "item")
    rank_within_size = F.row_number().over(
        Window.partitionBy("partition", "size").orderBy("item")
    )
    while partitions > 1:
        partitions = math.ceil(partitions / fan_in)
        underfull = items.where(F.col("size") < min_full_size).withColumn(
            "partition", F.expr(f"partition div {fan_in}")
        )
        items = materialise(underfull, "underfull")
        candidates = (
            items.withColumn("turn", rank_within_size)
            .where(F.col("turn") <= fan_in)
            .drop("turn")
        )
        packed = materialise(_best_fit(candidates, partitions, capacity), "merged")
        merged = packed.groupBy("partition", "bin").agg(
            F.min_by("item", F.struct("offset", "item")).alias("item"),
            F.sum("size").alias("size"),
        )
        level_moves = (
            packed.selectExpr("item AS mover", "bin", "offset")
            .join(merged.selectExpr("bin", "item AS host"), "bin")
            .where("mover != host")
        )
        updated_moves = moves.join(
            level_moves, F.col("target") == F.col("mover"), "left"
        ).selectExpr(
            "home",
            "coalesce(host, target) AS target",
            "shift + coalesce(offset, 0) AS shift",
        )
        moves = materialise(
            updated_moves.union(level_moves.select("mover", "host", "offset")), "moves"
        )
        # Once every bin is more than half full, no further merges are possible at any level.
        if partitions == 1 or merged.where(2 * F.col("size") <= capacity).isEmpty():
            break
        items = merged.drop("bin").unionByName(items.join(packed, "item", "anti"))
    return moves


def _best_fit(items: DataFrame, partitions: int, capacity: int) -> DataFrame:
    """Add ``bin`` and ``offset`` by best-fit decreasing. Streams rows, keeping one partition's open bins in memory."""

    def assign_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            for row, (partition, size) in enumerate(
                zip(batch["partition"].to_pylist(), batch["size"].to_pylist())
            ):
                if bins is None or bins.partition != partition:
                    bins = _OpenBins(partition, capacity)
                assignments[:, row] = bins.place(size)
            yield batch.append_column("bin", pa.array(assignments[0])).append_column(
                "offset", pa.array(assignments[1])
            )

    sorted_items = items.repartition(partitions, "partition").sortWithinPartitions(
        "partition", F.desc("size"), "item"
    )
    return sorted_items.mapInArrow(
        assign_bins,
        StructType(list(items.schema)).add("bin", "long").add("offset", "long"),
    )


class _OpenBins:
    """The open bins of one partition, sorted by free space. The high bits of a bin id hold the partition id."""

    def __init__(self, partition: int, capacity: int):
        self.partition = partition
        self._capacity = capacity
        self._next_id = partition << 32
        self._by_room: list[tuple[int, int]] = []

    def place(self, size: int) -> tuple[int, int]:
        """Add an item to the fullest bin that fits it, opening a new bin if needed. Return the bin id and offset."""
        if size > self._capacity:
            raise ValueError(
                f"A piece of {size} tokens does not fit a sequence of {self._capacity}."
            )
        best_fit_index = bisect_left(self._by_room, (size,))
        if best_fit_index < len(self._by_room):
            free_space, bin_id = self._by_room.pop(best_fit_index)
        else:
            free_space, bin_id = self._capacity, self._next_id
            self._next_id += 1
        if free_space > size:
            insort(self._by_room, (free_space - size, bin_id))
        return bin_id, self._capacity - free_space


class _LazyEncoder:
    """An encoder that loads its tokenizer from a JSON definition on first use."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def is_byte_level(self) -> bool:
        """Return whether the tokenizer is plain byte-level BPE, which can encode each word independently."""
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(
                _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
                for token in added_tokens
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )

    def encode_texts(self, texts: Sequence[bytes]) -> list[bytes]:
        return [self._encode(text.decode(errors="replace")) for text in texts]

    def encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Encode words with byte-level BPE. Plain words go directly to the BPE model, which is three times as fast."""
        apply_bpe = self._tokenizer.model.tokenize
        return [
            (
                serialise_ids(
                    [
                        token.id
                        for token in apply_bpe(
                            word.decode("latin-1").translate(_BYTE_ALPHABET)
                        )
                    ]
                )
                if is_one_word(text := word.decode(errors="replace"))
                else self._encode(text)
            )
            for word in words
        ]

    def _encode(self, text: str) -> bytes:
        return serialise_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
