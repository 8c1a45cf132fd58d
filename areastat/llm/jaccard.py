"""Exact Jaccard similarity self-join on word shingles using count-vector R-trees, and near-duplicate clustering.

A single R-tree over the whole corpus would still compare almost every pair of texts of similar length. The points
are therefore partitioned across many small trees, without introducing false negatives:

1. Deduplicate identical shingle sets, keeping one representative of each.
2. Prune sets with too many shingles that are known to occur in no other set.
3. Apply prefix filtering: with shingles sorted by ascending frequency, two matching sets must share a prefix shingle.
   Each prefix shingle is a bucket key, and each bucket gets its own tree (:mod:`areastat.llm.count_tree`).

Candidate pairs returned by the trees are then verified against their shingles.
"""

import hashlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.llm.components import connected_components
from areastat.llm.count_tree import FAN_OUT, count_vector, find_candidate_pairs
from areastat.llm.frames import (
    nest_rows,
    drop_materialised,
    to_list_array,
    materialise,
    unnest_rows,
    with_python_columns,
    with_struct_fields,
)
from areastat.llm.words import (
    Words,
    sizes_to_offsets,
    chain,
    concat_ranges,
    rolling_reduce,
)
from areastat.operators.joins import hint_join_by_size

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

_CENTRAL_POINTS = 2
# The prefilter samples this multiple of the largest fraction of unique shingles a matching set can have.
_SCREENING_MARGIN = 1.5


class JaccardJoin:
    """A corpus indexed for a self-join. Two documents match if their Jaccard similarity is at least ``percent``%.

    Each document is represented by its distinct ``width``-word shingles, after splitting on ASCII whitespace and
    lowercasing A to Z; a shorter text is a single shingle. Shingles are compared by 64-bit hash. Null and empty texts
    have no shingles and never match, and long texts are not truncated. For duplicate ids, the text with the most
    shingles is used. Rows with a null id and all other columns are ignored. Empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        percent: int = SIMILAR_PERCENT,
        width: int = SHINGLE_WORDS,
        fan_out: int = FAN_OUT,
    ):
        if not 0 < percent <= 100:
            raise ValueError("The similarity must be a percentage above 0.")
        self._percent, self._fan_out = percent, fan_out
        texts = documents.select(F.col("doc_id").cast("long"), "text").where(
            "doc_id IS NOT NULL"
        )
        sample_fraction = min(1.0, _SCREENING_MARGIN * (100 - percent) / 100)
        sketches = materialise(
            _with_shingles(texts, width, sample_fraction).drop("text"), "outlines"
        )
        largest_set = F.max(F.struct("size", "digest")).alias("own")
        self._members = materialise(
            sketches.groupBy("doc_id").agg(largest_set).select("doc_id", "own.*"),
            "members",
        )
        grouped_by_digest = self._members.where("size > 0").groupBy("digest", "size")
        self._sets = materialise(
            grouped_by_digest.agg(F.min("doc_id").alias("doc_id")), "sets"
        )
        candidate_sets = _prefilter_sets(self._sets, sketches, percent)
        drop_materialised(sketches)
        self._shared = _find_shared_shingles(texts, candidate_sets, width, percent)
        self._points = _points(self._shared, percent)

    def membership(self) -> DataFrame:
        """Return ``n_shingles`` and ``representative`` (the smallest id with the same set) for each ``doc_id``."""
        joined = self._members.join(
            self._sets.selectExpr("digest", "doc_id AS smallest"), "digest", "left"
        )
        return joined.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(smallest, doc_id) AS representative",
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives as ``first`` (the smaller id), ``second`` and ``jaccard``.

        The number of pairs is quadratic in the cluster size. Use ``classes`` if only cluster membership is needed.
        """
        return self._linked(self._points)

    def classes(self) -> DataFrame:
        """Return ``n_shingles`` and ``component_id`` (the smallest id in the connected component) per ``doc_id``.

        The first pass probes with a few central points per bucket, which connects most of a large cluster at linear
        cost. The second probes with all points but skips pairs in the same component, as those edges are redundant.
        """
        initial_components = connected_components(
            self._linked(self._points, _CENTRAL_POINTS)
        )
        remaining_points = materialise(
            self._points.where(f"members > {_CENTRAL_POINTS + 1}").join(
                initial_components, "id", "left"
            ),
            "points",
        )
        components = connected_components(
            initial_components.union(self._linked(remaining_points).drop("jaccard"))
        )
        return (
            self.membership()
            .join(
                materialise(components, "classes"),
                F.col("representative") == F.col("id"),
                "left",
            )
            .selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, representative) AS component_id",
            )
        )

    def _linked(self, points: DataFrame, probes: int | None = None) -> DataFrame:
        if "component" not in points.columns:
            points = points.withColumn("component", F.lit(None).cast("long"))
        return _verify(
            find_candidate_pairs(points, self._percent, probes, self._fan_out),
            self._shared,
            self._percent,
        )


def drop_near_duplicates(
    documents: DataFrame, percent: int = SIMILAR_PERCENT, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties by longest text.

    Rows with a null id are not clustered and are all retained. The columns are unchanged.
    """
    canonical_ids = (
        JaccardJoin(documents, percent, width)
        .classes()
        .where("doc_id = component_id")
        .select("doc_id")
    )
    rows = nest_rows(
        documents,
        doc_id=F.col("doc_id"),
        rank=F.struct(F.octet_length("text"), F.xxhash64("text")),
    )
    deduplicated = (
        rows.join(canonical_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
    )
    return unnest_rows(deduplicated).union(documents.where("doc_id IS NULL"))


def _with_shingles(
    texts: DataFrame, width: int, sample_fraction: float = 1.0
) -> DataFrame:
    """Add each set's ``size``, ``digest`` and the ``shingles`` in the lowest ``sample_fraction`` of the hash range."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def compute_shingle_columns(batch: Sequence[bytes]) -> dict:
        sets = _compute_shingle_sets(batch, width)
        samples = [hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets]
        return {
            "size": list(map(len, sets)),
            "digest": [
                hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets
            ],
            "shingles": to_list_array(
                sizes_to_offsets(list(map(len, samples))),
                np.concatenate(samples).view(np.int64),
            ),
        }

    return with_python_columns(
        texts, compute_shingle_columns, "size long, digest binary, shingles array<long>"
    )


def _compute_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text. Short texts are zero-padded to one full shingle."""
    words = Words([text.lower() for text in texts])
    offsets = sizes_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    shingles = rolling_reduce(padded, width, chain)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    sorted_hashes = (
        np.sort(shingles[start : start + count])
        for start, count in zip(offsets.tolist(), counts.tolist())
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_hashes
    ]


def _prefilter_sets(sets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Drop sets with too many unique shingles to reach the similarity threshold with any other set.

    Sampling a fixed part of the hash range prunes almost all non-duplicate texts at a fraction of the cost. A set is
    retained if its sample is inconclusive, so the choice of range does not affect the final result.
    """
    unique_counts = (
        sketches.join(sets, ["doc_id", "digest"], "semi")
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
        .where("doc_id = last")
        .groupBy("doc_id")
        .count()
    )
    candidate_sets = sets.join(unique_counts, "doc_id", "left").where(
        f"100 * (size - coalesce(count, 0)) >= {percent} * size"
    )
    return materialise(
        candidate_sets.selectExpr("doc_id", "digest AS wanted"), "screened"
    )


def _find_shared_shingles(
    texts: DataFrame, candidate_sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ``id``, ``size`` and ``shared`` shingles (rarest first) for sets that share enough shingles to match."""
    shingled = _with_shingles(
        texts.join(hint_join_by_size(candidate_sets, candidate_sets.count()), "doc_id"),
        width,
    ).where("digest = wanted")
    sets = materialise(
        shingled.selectExpr("doc_id AS id", "size", "shingles").dropDuplicates(["id"]),
        "shingles",
    )
    postings = sets.select("id", "size", F.explode("shingles").alias("shingle")).hint(
        "merge"
    )
    frequencies = materialise(
        postings.groupBy("shingle").count().where("count > 1"), "frequencies"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    shared = (
        postings.join(frequencies, "shingle")
        .groupBy("id", "size")
        .agg(rarest_first.alias("shared"))
    )
    eligible_sets = materialise(
        shared.where(f"100L * size(shared) >= {percent} * size"), "shared"
    )
    drop_materialised(sets, frequencies)
    return eligible_sets


def _points(shared: DataFrame, percent: int) -> DataFrame:
    """Emit each set as a count-vector point in the bucket of each of its prefix shingles.

    If that shingle is the first a pair has in common, their overlap is at most the suffix length from it (``rest``),
    which gives an upper bound on the other set's size (``reach``). Buckets with identical members are deduplicated,
    as only the earliest in prefix order is needed.
    """
    min_overlap = f"int(({percent} * size + 99) div 100)"
    postings = (
        shared.selectExpr(
            "id",
            "size",
            "size(shared) AS n_shared",
            f"posexplode(slice(shared, 1, size(shared) + 1 - {min_overlap})) AS (skipped, bucket)",
        )
        .selectExpr("bucket", "id", "size", "bigint(n_shared - skipped) AS rest")
        .hint("merge")
    )
    buckets = (
        postings.groupBy("bucket")
        .agg(
            F.expr("(count(*) AS members, min(id), bit_xor(xxhash64(id))) AS who"),
            F.sum("rest").alias("earliness"),
        )
        .where("who.members > 1")
        .groupBy("who")
        .agg(F.max_by("bucket", "earliness").alias("bucket"))
        .select("bucket", "who.members")
    )
    bucketed = postings.join(materialise(buckets, "buckets"), "bucket").selectExpr(
        "bucket",
        "members",
        "id",
        "size",
        f"{100 + percent} * rest div {percent} - size AS reach",
    )
    return materialise(
        bucketed.join(
            shared.select("id", count_vector(F.col("shared")).alias("counts")), "id"
        ),
        "points",
    )


def _verify(pairs: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    for side in ("first", "second"):
        pairs = pairs.join(shared.toDF(side, f"{side}_size", f"{side}_shared"), side)
    overlap = F.size(F.array_intersect("first_shared", "second_shared")).cast("long")
    return (
        with_struct_fields(pairs, F.struct(overlap.alias("overlap")))
        .where(f"100 * overlap >= {percent} * (first_size + second_size - overlap)")
        .selectExpr(
            "first",
            "second",
            "overlap / (first_size + second_size - overlap) AS jaccard",
        )
    )
