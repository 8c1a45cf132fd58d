import random
from collections import Counter

import pytest

from areastat.llm import queries, rlz
from areastat.llm.substrings import remove_repeated_passages
from areastat.plans.statements import load_statements
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_rows, run_statement


def split(text):
    return (text or "").encode().split()


def deduplicate_brute_force(texts, width):
    seen, deduplicated = set(), []
    for tokens in map(split, texts):
        windows = [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        deduplicated.append(
            [
                token
                for position, token in enumerate(tokens)
                if position not in duplicate_positions
            ]
        )
        seen.update(windows)
    return deduplicated


def assert_matches_brute_force(spark, texts, width):
    rows = collect_sorted(remove_repeated_passages(documents(spark, texts), width))
    tokenized_texts = list(map(split, texts))
    for row, tokens, expected_tokens in zip(
        rows, tokenized_texts, deduplicate_brute_force(texts, width), strict=True
    ):
        assert (split(row.text), row.n_words, row.n_removed) == (
            expected_tokens,
            len(tokens),
            len(tokens) - len(expected_tokens),
        )
        for start, length, source_id, source_start in row.duplicate_spans:
            assert (
                source_id < row.doc_id
                and tokens[start:][:length]
                == tokenized_texts[source_id][source_start:][:length]
            )


def factorize_text(text, *references):
    target, *hashed_references = rlz.hash_texts(
        [" ".join(letters).encode() for letters in (text, *references)], 3
    )
    return list(rlz.factorize(target, hashed_references, 3))


def test_factorize_prefers_longest_match_then_earliest_reference():
    assert factorize_text("xabcdey", "abc", "zabcde", "abcde") == [(1, 5, 1, 1)]
    assert factorize_text("abxde", "abcde") == factorize_text("ab", "ab") == []


def test_factorize_finds_match_across_factor_boundary():
    assert factorize_text("abcdefg", "abcd", "cde") == [(0, 4, 0, 0), (2, 3, 1, 0)]


def test_removes_duplicate_passages_and_keeps_first_occurrence(spark):
    rng = random.Random(1)
    passage = words(200, seed=1)
    long_doc = words(60_000, seed=2)
    quoting_docs = [
        [f"open{n}", *passage[start : start + n], f"close{n}"]
        for n in (49, 50, 51, 80)
        for start in (0, 33, 120)
    ]
    edited_docs = [
        [word if rng.random() > 0.015 else "edit" for word in words(300, seed=3)]
        for _ in range(40)
    ]
    boilerplate_docs = [
        words(20, 100 + seed) + words(40, seed=4) + words(20, 200 + seed % 7)
        for seed in range(40)
    ]
    token_lists = [
        *quoting_docs,
        passage,
        *edited_docs,
        *boilerplate_docs,
        long_doc,
        long_doc[9000:] + long_doc[:500],
        words(60, 5) * 3,
        ["a", "b"] * 400,
    ]
    texts = [
        *map(" ".join, token_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "b a " * 30,
        " ".join(passage).upper(),
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, 50)


@pytest.mark.parametrize("width", [1, 9])
def test_matches_brute_force_on_two_word_vocabulary(spark, width):
    rng = random.Random(width)
    assert_matches_brute_force(
        spark,
        [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(60)],
        width,
    )


def test_preserves_whitespace_and_handles_nulls_and_duplicate_ids(spark):
    rows = [
        (None, "a b c d", "a b c d"),
        (1, "a b c x", "a b c x"),
        (1, "a b c x", "a b c x"),
        (1, "y b c e", "y b c e"),
        (2, "One,\n\ttwo: a\nb  c three \n", "One,\n\ttwo: three \n"),
        (3, "b c d", "b c d"),
        (4, "a b c e", ""),
        (5, None, None),
    ]
    ids, texts, expected = zip(*rows)
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, texts, ids), "n_words", "N_Removed"),
        width=3,
    )
    assert_conflicting_columns_preserved(result_df)
    assert Counter(result_df.select("doc_id", "text").collect()) == Counter(
        zip(ids, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_repeated_passages_query_matches_reference_sql_after_shuffle_output_loss(
    spark, sample_dir
):
    result_df = queries.repeated_passages(spark, sample_dir)
    spark_env = spark.sparkContext._jsc.sc().env()
    result_df.collect()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(
        result_df.toArrow(),
        run_statement(load_statements()["repeated_passages"], sample_dir),
    )
