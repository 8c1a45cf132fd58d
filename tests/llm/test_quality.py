import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from areastat.llm import queries
from areastat.llm.crf import LinearChainCrf
from areastat.llm.quality import assess_quality, fit_line_model
from areastat.llm.tables import read_table
from areastat.llm.training import SampleLimit, held_out, sample_labelled_documents
from areastat.operators.reshape import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    make_menu_text,
    make_prose,
    with_conflicting_columns,
)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_prose(90, seed) if seed % 2 else make_menu_text(40, seed)
        for seed in range(60)
    ]
    return fit_line_model(
        documents(spark, texts), labels(spark, [(seed, seed % 2) for seed in range(60)])
    )


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_viterbi_and_expectations_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([4, 0, 1, 7, 2])
    crf = LinearChainCrf(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
    features = rng.normal(size=(14, 3))
    best_labels = []
    marginals = []
    transitions = np.zeros((2, 2))
    for scores in filter(len, np.split(features @ crf.weights, lengths.cumsum())):
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        weights = np.exp(
            [
                scores[range(len(p)), p].sum() + crf.transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        best_labels += paths[weights.argmax()].tolist()
        marginals += (weights @ paths / weights.sum()).tolist()
        for path, probability in zip(paths, weights / weights.sum()):
            for transition in pairwise(path):
                transitions[transition] += probability
    actual_marginals, actual_transitions = crf.expectations(features, lengths)
    assert crf.viterbi(features, lengths).tolist() == best_labels
    assert actual_marginals[:, 1] == pytest.approx(
        marginals
    ) and actual_transitions == pytest.approx(transitions)


def test_base_metrics_match_reference_implementation(spark, model):
    threshold_text = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
    texts = [
        *EDGE_CASE_TEXTS,
        threshold_text,
        threshold_text.replace(" 7", ""),
        "a\n \n \na\na \na\r\na",
        make_menu_text(9, 1),
        make_prose(200_000, 1),
    ]
    rows = collect_sorted(assess_quality(documents(spark, texts), model))
    assert [row[2:8] for row in rows] == [
        compute_reference_metrics(text or "") for text in texts
    ]
    assert not any(row.kept for row in rows if row.base_failed)


def test_content_share_determines_whether_document_is_kept(spark, model):
    texts = [
        f"{make_menu_text(8, 100)}\n\n{make_prose(60, 101)}\n{make_menu_text(4, 102)}",
        f"{make_prose(40, 103)}\n{make_menu_text(20, 104)}",
        f"{make_prose(20, 105)}\n{make_menu_text(40, 106)}",
    ]
    mostly_content, half_content, mostly_boilerplate = collect_sorted(
        assess_quality(documents(spark, texts), model)
    )
    assert (
        mostly_content.boilerplate_lines,
        mostly_content.content_share,
        mostly_content.kept,
    ) == ([0, 1, 6], 60 / 84, True)
    assert (half_content.content_share, half_content.kept) == (0.5, True)
    assert (mostly_boilerplate.base_failed, mostly_boilerplate.kept) == (False, False)


def test_only_base_rules_apply_without_labels(spark):
    input_df = with_conflicting_columns(
        documents(spark, [make_menu_text(40, 1)] * 2, [None, None]), "kept", "N_words"
    )
    result_df = assess_quality(input_df, fit_line_model(input_df, labels(spark, [])))
    assert_conflicting_columns_preserved(result_df)
    assert [row.kept for row in result_df.collect()] == [True, True]


def test_empty_input_returns_no_rows(spark, model):
    assert assess_quality(documents(spark, []), model).collect() == []


def test_training_sample_respects_sample_limit(spark):
    documents_df = documents(
        spark,
        [*["ten bytes."] * 40, "x" * 999, None, None],
        [*range(20), *range(20), 20, 21, None],
    )
    labels_df = labels(
        spark,
        [
            *((n, 1) for n in range(19)),
            (0, 0),
            (19, None),
            (20, 0),
            (21, 0),
            (None, 0),
            (99, 0),
        ],
    )
    for limit, expected_positives in (
        (SampleLimit(5, 100), 5),
        (SampleLimit(50, 100), 10),
        (SampleLimit(50, 900), 19),
    ):
        sample = sample_labelled_documents(
            documents_df, labels_df, "quality", limit
        ).to_pylist()
        assert Counter((row["text"], row["label"]) for row in sample) == {
            (b"ten bytes.", True): expected_positives,
            (b"", False): 1,
        }


def test_held_out_predictions_match_labels(spark, large_dir):
    assessed_df = queries.document_quality(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    held_out_df = assessed_df.where(held_out()).where("NOT base_failed")
    keep_rate_by_label = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.05
