import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastat.llm import queries, sharding
from areastat.llm.sharding import (
    communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
)
from areastat.llm.tables import read_table
from areastat.operators.reshape import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)


def draws(spark, num_samples, population_size, num_successes, num_draws):
    param_cols = (
        F.lit(param).cast("long")
        for param in (population_size, num_successes, num_draws)
    )
    return np.array(
        [
            row[0]
            for row in spark.range(num_samples)
            .select(sample_hypergeometric(*param_cols, F.col("id")))
            .collect()
        ]
    )


def get_shard_sizes(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    return [sizes[shard] for shard in sorted(sizes)]


def test_samples_follow_hypergeometric_distribution(spark):
    observed = np.bincount(draws(spark, 20_000, 20, 7, 12), minlength=8)
    expected = np.array(
        [
            20_000 * math.comb(7, k) * math.comb(13, 12 - k) / math.comb(20, 12)
            for k in range(8)
        ]
    )
    assert ((observed - expected) ** 2 / expected).sum() < 25


def test_sampling_handles_degenerate_and_very_large_parameters(spark):
    degenerate_cases = {(0, 0, 0): 0, (9, 9, 4): 4, (9, 4, 9): 4, (9, 0, 4): 0}
    assert all(
        set(draws(spark, 5, *params)) == {expected}
        for params, expected in degenerate_cases.items()
    )
    z_scores = (draws(spark, 16, 4 * 10**10, 10**9, 10**9) - 2.5e7) / (
        2.5e7 * 0.975**2
    ) ** 0.5
    assert abs(z_scores.mean()) < 1 and 0.5 < z_scores.std() < 1.6


def test_communication_matrix_sums_match_partition_sizes_and_quotas(spark):
    partition_sizes = {0: 500, 1: 3, 2: 120, 6: 377}
    quotas = [400, 0, 350, 249, 1]
    rows = communication_matrix(
        create_small_dataframe(
            spark, partition_sizes.items(), "partition long, count long"
        ),
        3,
        quotas,
        0,
    ).collect()
    matrix = {row.partition: np.diff(row.bounds)[:5] for row in rows}
    assert {
        partition: counts.sum() for partition, counts in matrix.items() if counts.any()
    } == partition_sizes
    assert sum(matrix.values()).tolist() == quotas and all(
        (counts >= 0).all() for counts in matrix.values()
    )


def test_shuffle_is_balanced_uniform_and_deterministic(spark):
    def collect_shuffled(df, seed):
        return sorted(
            shuffle_into_shards(df, 3, "id", seed, partition_rows=500).collect()
        )

    rows = collect_shuffled(spark.range(6002), seed=1)
    assert get_shard_sizes(rows) == [2001, 2001, 2000]
    assert (
        rows
        == collect_shuffled(spark.range(6002).repartition(5), seed=1)
        != collect_shuffled(spark.range(6002), seed=2)
    )
    # Chi-squared test: in a uniform shuffle, a row's output position is independent of its input position.
    observed, *_ = np.histogram2d(
        [row.id for row in rows], [2001 * row.shard + row.slot for row in rows], bins=10
    )
    assert 45 < ((observed - observed.mean()) ** 2 / observed.mean()).sum() < 125


def test_assigns_slot_to_every_edge_case_row(spark):
    input_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1, 1] * 6),
        "shard",
        "SLOT",
        "draw",
        "run",
        "bounds",
    )
    result_df = shuffle_into_shards(input_df, 4, partition_rows=5)
    assert_native_plan(result_df)
    assert_conflicting_columns_preserved(result_df)
    assert get_shard_sizes(result_df.collect()) == [5, 5, 4, 4]
    assert Counter(row.text for row in result_df.collect()) == Counter(
        EDGE_CASE_TEXTS * 2
    )


def test_duplicate_key_assignment_is_independent_of_input_order(spark):
    """A retried task may read its rows in a different order."""
    texts = [f"text {i}" for i in range(24)]
    forward_rows, reversed_rows = (
        sorted(
            shuffle_into_shards(documents(spark, ordered_texts, [7] * 24), 4).collect()
        )
        for ordered_texts in (texts, texts[::-1])
    )
    assert forward_rows == reversed_rows and get_shard_sizes(forward_rows) == [6] * 4


def test_hot_key_does_not_cause_partition_skew(spark, monkeypatch):
    partition_sizes = []
    original_fn = communication_matrix
    monkeypatch.setattr(
        sharding,
        original_fn.__name__,
        lambda *args: partition_sizes.extend(args[0].collect()) or original_fn(*args),
    )
    input_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "map('same', 'text') AS notes"
    )
    shuffled_rows = shuffle_into_shards(input_df, 4, partition_rows=200).collect()
    assert (
        get_shard_sizes(shuffled_rows) == [750] * 4
        and max(row["count"] for row in partition_sizes) < 300
    )
    assert Counter(row.doc_id for row in shuffled_rows) == Counter(
        row.doc_id for row in input_df.collect()
    )
    assert all(
        200 < count < 300
        for count in Counter(
            row.shard for row in shuffled_rows if row.doc_id is None
        ).values()
    )


def test_handles_small_inputs_and_rejects_zero_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 8).collect() == []
    assert get_shard_sizes(
        shuffle_into_shards(documents(spark, "abc"), 8).collect()
    ) == [1, 1, 1]
    assert get_shard_sizes(
        shuffle_into_shards(documents(spark, "abc"), 1, partition_rows=1).collect()
    ) == [3]
    with pytest.raises(ValueError):
        shuffle_into_shards(documents(spark, []), 0)


def test_document_shards_query_assigns_every_document(spark, tiny_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in read_table(spark, tiny_dir, "documents").collect()
    }
    rows = queries.document_shards(spark, tiny_dir).collect()
    assert get_shard_sizes(rows) == [len(texts) // 8] * 8
    assert {row[0]: row[1:4] for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    }
