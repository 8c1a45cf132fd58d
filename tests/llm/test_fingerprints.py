import random

import pytest
import xxhash
from pyspark.sql import functions as F

from areastat.llm.fingerprints import (
    DEFAULT_NUM_CELLS,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from areastat.operators.reshape import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)


def make_versions_df(spark, pairs):
    return create_small_dataframe(spark, pairs, "old string, new string")


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def digests(text):
    paragraphs = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph, seed=42), signed=True)
        for paragraph in paragraphs
    }


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    rng = random.Random(5)
    pairs = [
        tuple(make_paragraphs(rng.sample(range(size), size * 3 // 4)) for _ in "ab")
        for size in range(0, 400, 3)
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    result = compare_versions(make_versions_df(spark, pairs), "old", "new")
    assert_native_plan(result)
    rows = result.collect()
    assert len(rows) == len(pairs)
    for row in rows:
        old, new = digests(row.old), digests(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    pairs = [
        (make_paragraphs(range(20_000)), make_paragraphs(range(1, 20_002))),
        (make_paragraphs(range(3000)), make_paragraphs(range(1500, 4500))),
    ]
    small_diff, large_diff = compare_versions(
        make_versions_df(spark, pairs), "old", "new"
    ).collect()
    assert (small_diff.cells, len(small_diff.removed), len(small_diff.added)) == (
        DEFAULT_NUM_CELLS,
        1,
        2,
    )
    assert large_diff.cells > 3000 and large_diff.likeness == pytest.approx(1 / 3)


def test_fingerprints_ignore_order_duplicates_and_blank_lines(spark):
    pairs = [
        ("a\nb", " b \r\n\na\na"),
        (None, " \n"),
        ("a\nb", "a\nB"),
        ("a b", "a\nb"),
    ]
    matches = make_versions_df(spark, pairs).select(
        fingerprint(F.col("old")) == fingerprint(F.col("new"))
    )
    assert [row[0] for row in matches.collect()] == [True, True, False, False]


def test_recovers_small_diff_from_stored_fingerprints(spark):
    pairs = [
        (make_paragraphs(range(500)), make_paragraphs(range(2, 500))),
        (None, ""),
        (make_paragraphs(range(500)), ""),
    ]
    old = fingerprint(F.col("old"))
    new = fingerprint(F.col("new"))
    fingerprints_df = (
        make_versions_df(spark, pairs)
        .select(old, new, fingerprint(F.col("new"), 9))
        .toDF("old", "new", "tiny")
    )
    rows = fingerprints_df.select(
        *(
            compare_fingerprints(F.col("old"), F.col(column))
            for column in ("new", "tiny")
        )
    ).collect()
    assert [row[0] for row in rows] == [
        (sorted(digests(make_paragraphs([0, 1]))), [], 0.996, DEFAULT_NUM_CELLS),
        ([], [], 1, DEFAULT_NUM_CELLS),
        None,
    ]
    assert [row[1] for row in rows] == [None] * 3


def test_handles_conflicting_columns_and_empty_input(spark):
    result = compare_versions(
        with_conflicting_columns(
            make_versions_df(spark, [("a", "a")] * 2), "Likeness", "cells"
        ),
        "old",
        "new",
    )
    assert_conflicting_columns_preserved(result)
    assert [row.likeness for row in result.collect()] == [1, 1]
    assert compare_versions(make_versions_df(spark, []), "old", "new").collect() == []
