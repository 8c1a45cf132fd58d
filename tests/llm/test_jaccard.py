import random
from itertools import combinations

import numpy as np
import pytest

from areastat.llm import jaccard, queries
from areastat.llm.components import connected_components
from areastat.llm.count_tree import find_candidate_pairs
from areastat.llm.jaccard import JaccardJoin, drop_near_duplicates
from areastat.operators.reshape import create_small_dataframe
from areastat.plans.statements import load_statements
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    make_prose,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows, run_statement


def assert_matches_brute_force(join, texts, percent=80, width=5):
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, 1))
        }
        - {()}
        for tokens in tokenized_texts
    ]
    component_ids, links = list(range(len(texts))), []
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
            links += (
                [(i, j, overlap / len(a | b))]
                if (shingle_sets.index(a), shingle_sets.index(b)) == (i, j)
                else []
            )
    assert sorted(join.classes().collect()) == list(
        zip(range(len(texts)), map(len, shingle_sets), component_ids)
    )
    assert sorted(join.links().collect()) == links


def apply_random_edits(original, num_edits, rng):
    edited = list(original)
    for _ in range(num_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 2)] = words(
            rng.randint(0, 2), rng.randrange(10**9)
        )
    return edited


def test_links_and_classes_match_brute_force(spark):
    rng = random.Random(1)
    boilerplate = words(30, seed=0)
    long_doc = words(30_000, seed=9)
    near_duplicates = [
        apply_random_edits(words(size, size), rng.randint(0, 5), rng)
        for size in (20, 60, 150)
        for _ in range(60)
    ]
    boilerplate_docs = [
        boilerplate + words(rng.randint(0, 12), 1000 + seed) for seed in range(60)
    ]
    overlapping_docs = [
        words(400, seed=7)[start : start + 100] for start in range(0, 300, 8)
    ]
    threshold_cases = [words(14, 5), words(14, 5)[:-2], words(13, 6), words(13, 6)[:-2]]
    token_lists = [
        *near_duplicates,
        *boilerplate_docs,
        *overlapping_docs,
        *threshold_cases,
        long_doc,
        apply_random_edits(long_doc, 50, rng),
    ]
    texts = [
        *map(" ".join, token_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "one one",
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(JaccardJoin(documents(spark, texts), fan_out=4), texts)


@pytest.mark.parametrize(("percent", "width"), [(60, 1), (100, 2)])
def test_custom_threshold_and_width_match_brute_force_on_small_vocabulary(
    spark, percent, width
):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123", k=rng.randint(1, 12)))
        for _ in range(150)
    ]
    assert_matches_brute_force(
        JaccardJoin(documents(spark, texts), percent, width), texts, percent, width
    )


def test_connects_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    pair_counts, original_verify = [], jaccard._verify
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_verify(pairs_df, *args),
    )
    texts = [f"{make_prose(40, seed=1)} number{n % 2000}" for n in range(3000)]
    assert (
        JaccardJoin(documents(spark, texts)).classes().where("component_id = 0").count()
        == 3000
    )
    assert sum(pair_counts) < 2 * 2000


def test_candidate_pairs_are_exactly_those_within_count_bound(spark):
    counts = np.random.default_rng(3).integers(0, 6, (80, 4))
    rows = [
        (
            n % 2,
            40,
            n,
            int(doc_counts.sum()),
            99,
            doc_counts.tolist(),
            0 if n < 30 else None,
        )
        for n, doc_counts in enumerate(counts)
    ]
    schema = "bucket long, members long, id long, size long, reach long, counts array<int>, component long"
    candidate_pairs = find_candidate_pairs(
        create_small_dataframe(spark, rows, schema), percent=70, fan_out=4
    ).collect()
    assert sorted(map(sorted, candidate_pairs)) == [
        [a, b]
        for a, b in combinations(range(80), 2)
        if a % 2 == b % 2
        and b >= 30
        and 170 * counts[[a, b]].min(axis=0).sum() >= 70 * counts[[a, b]].sum()
    ]


def test_connected_components_merge_across_partitions(spark):
    nodes = random.Random(4).sample(range(-20, 40), 60)
    edges = [
        (a, b) for path in (nodes[:40], nodes[40:]) for a, b in zip(path, path[1:])
    ] * 2 + [(99, 99)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long").repartition(8),
        task_links=8,
    )
    assert sorted(components_df.collect()) == sorted(
        (node, min(path)) for path in (nodes[:40], nodes[40:]) for node in path
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text_a = make_prose(50, seed=1)
    text_b = make_prose(60, seed=2)
    ids = [7, 7, 8, 9, 9, 10, None, None, 11]
    texts = [text_a, text_a, text_a, "short", text_b, text_b, text_a, text_a, None]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, texts, ids), "component_id", "digest")
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    assert [row[:2] for row in collect_sorted(deduplicated_df)] == [
        (None, text_a),
        (None, text_a),
        (7, text_a),
        (9, text_b),
        (11, None),
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert JaccardJoin(documents(spark, [])).classes().collect() == []
    with pytest.raises(ValueError):
        JaccardJoin(documents(spark, []), percent=0)


def test_near_duplicates_query_matches_reference_sql(spark, sample_dir):
    expected = run_statement(load_statements()["near_duplicates"], sample_dir)
    assert_same_rows(queries.near_duplicates(spark, sample_dir).toArrow(), expected)
