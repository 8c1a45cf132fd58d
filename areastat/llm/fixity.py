"""Integrity checks for web archive replicas using Merkle trees.

Leaves are record hashes. Each parent hashes its sorted children, rolling up through increasingly wide offset ranges,
files, file groups and finally the whole replica. Replicas with equal root hashes are identical. Otherwise, only
branches with mismatched hashes are traversed to locate the corrupt records. Fan-out is bounded and each level is a
DataFrame, so no single task has to process a very large file or a very large number of files.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.llm.frames import materialise
from areastat.llm.warc import SPLIT_BYTES, hash_records
from areastat.operators.joins import hint_join_by_size

# Offsets are grouped into ranges of 1 GiB, 8 MiB and 64 KiB.
_RANGE_BITS = (30, 23, 16)
_FILE_GROUP_DIGITS = 3
_LEVELS = (
    "replica",
    "file_groups",
    "files",
    *(f"ranges_{bits}" for bits in _RANGE_BITS),
    "records",
)


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree with one DataFrame per level, root first. Each node has a root-relative ``path`` and a ``digest``."""

    levels: tuple[DataFrame, ...]

    @property
    def root(self) -> str | None:
        """The hex-encoded root hash, or None if the replica is empty."""
        root_row = self.levels[0].first()
        return root_row and root_row["digest"].hex()

    def save(self, manifest_dir: str) -> None:
        """Save the tree as a manifest so that later audits do not need access to the replica.

        Existing manifests are never overwritten. The root is written last, so a partial manifest cannot be loaded.
        """
        for name, level in reversed(list(zip(_LEVELS, self.levels, strict=True))):
            level.write.parquet(f"{manifest_dir}/{name}.parquet")

    @classmethod
    def load(cls, spark: SparkSession, manifest_dir: str) -> Self:
        """Load a tree from a saved manifest."""
        return cls(
            tuple(
                spark.read.parquet(f"{manifest_dir}/{name}.parquet") for name in _LEVELS
            )
        )


def build_merkle_tree(
    spark: SparkSession, replica_dir: str, split_bytes: int = SPLIT_BYTES
) -> MerkleTree:
    """Build a Merkle tree in one pass over a replica's WARC files. It depends only on file names and contents."""
    range_keys = (
        F.format_string("%016x", F.shiftright("offset", bits))
        for bits in (*_RANGE_BITS, 0)
    )
    path_segments = [
        F.substring(F.md5("file"), 1, _FILE_GROUP_DIGITS),
        F.col("file"),
        *range_keys,
    ]
    levels = [
        materialise(
            hash_records(spark, replica_dir, split_bytes).withColumn(
                "path", F.array(*path_segments)
            ),
            "leaves",
        )
    ]
    for depth in reversed(range(len(path_segments))):
        children = F.sort_array(
            F.collect_set(F.concat_ws("=", F.col("path")[depth], F.hex("digest")))
        )
        digest = F.unhex(F.sha2(F.array_join(children, "\n"), 256)).alias("digest")
        levels.insert(
            0,
            materialise(
                levels[0].groupBy(F.slice("path", 1, depth).alias("path")).agg(digest),
                "nodes",
            ),
        )
    return MerkleTree(tuple(levels))


def diff_replicas(expected: MerkleTree, actual: MerkleTree) -> DataFrame:
    """Return one row per ``file`` and ``offset`` where the actual replica differs from the expected one.

    ``finding`` is ``altered`` (different content), ``missing`` (no record starts at the offset), ``unexpected``
    (only in the actual replica) or ``moved`` (intact but elsewhere in the file, e.g. after a lost byte). Each side
    reports ``length``, ``sha256`` and ``readable``; the last indicates which side is corrupt. Identical replicas,
    including empty ones, produce no rows. Duplicate records are distinguished by offset.
    """
    mismatched_parents = None
    for depth, levels in enumerate(zip(expected.levels, actual.levels, strict=True)):
        if mismatched_parents is not None:
            is_child = F.slice("path", 1, depth - 1) == F.col("parent")
            levels = [
                level.join(mismatched_parents, is_child, "semi") for level in levels
            ]
        if depth == len(expected.levels) - 1:
            return _classify_differences(*levels)
        digests_match = F.expr("count(*) = 2 AND min(digest) = max(digest) AS agrees")
        mismatches = materialise(
            levels[0]
            .union(levels[1])
            .groupBy("path")
            .agg(digests_match)
            .where("NOT agrees"),
            "suspects",
        )
        if not (mismatch_count := mismatches.count()):
            break
        mismatched_parents = hint_join_by_size(
            mismatches.selectExpr("path AS parent"), mismatch_count * (depth + 1)
        )
    return _classify_differences(
        expected.levels[-1].limit(0), actual.levels[-1].limit(0)
    )


def _classify_differences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    def select_with_prefix(records: DataFrame, prefix: str) -> DataFrame:
        field_exprs = {
            "url": "url",
            "length": "length",
            "sha256": "lower(hex(digest))",
            "readable": "readable",
        }
        columns = (f"{expr} AS {prefix}_{field}" for field, expr in field_exprs.items())
        return materialise(
            records.selectExpr("file", "offset", *columns).distinct(), prefix
        )

    expected_records = select_with_prefix(expected, "expected")
    actual_records = select_with_prefix(actual, "found")
    # A record is intact, regardless of offset, if it occurs equally often in its file on both sides.
    signed_records = expected_records.withColumn("vote", F.lit(1)).union(
        actual_records.withColumn("vote", F.lit(-1))
    )
    intact_flags = materialise(
        signed_records.groupBy("file", "expected_sha256").agg(
            F.expr("sum(vote) = 0 AS intact")
        ),
        "intact",
    )

    def with_intact_flag(records: DataFrame, prefix: str) -> DataFrame:
        return records.join(
            intact_flags.toDF("file", f"{prefix}_sha256", f"{prefix}_intact"),
            ["file", f"{prefix}_sha256"],
        )

    finding_expr = """CASE
        WHEN expected_sha256 = found_sha256 OR expected_sha256 IS NULL AND found_intact THEN NULL
        WHEN expected_sha256 IS NULL THEN 'unexpected'
        WHEN expected_intact THEN 'moved'
        WHEN found_sha256 IS NULL OR found_intact THEN 'missing'
        ELSE 'altered' END AS finding"""
    return (
        with_intact_flag(expected_records, "expected")
        .join(with_intact_flag(actual_records, "found"), ["file", "offset"], "full")
        .selectExpr(
            "file",
            "offset",
            finding_expr,
            "coalesce(expected_url, found_url) AS url",
            *(
                f"{prefix}_{field}"
                for prefix in ("expected", "found")
                for field in ("length", "sha256", "readable")
            ),
        )
        .where("finding IS NOT NULL")
    )
