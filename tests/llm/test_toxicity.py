from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from areastat.llm import queries
from areastat.llm.tables import read_table
from areastat.llm.text_cnn import to_embedding_indices, fit_text_cnn
from areastat.llm.toxicity import (
    calibrate_threshold,
    fit_toxicity_model,
    calibrate_language_thresholds,
    score_toxicity,
)
from areastat.llm.training import SampleLimit, held_out
from areastat.operators.reshape import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    insert_insults,
    make_prose,
    with_conflicting_columns,
)


def corpus(spark, seeds):
    rows = [
        (seed, make_prose(80, seed), "es" if seed % 4 < 2 else "en", seed % 2)
        for seed in seeds
    ]
    rows = [
        (seed, insert_insults(text, seed, lang) if toxic else text, lang, toxic)
        for seed, text, lang, toxic in rows
    ]
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string, toxic int"
    )


def with_language(df, lang):
    return df.withColumn("lang", F.lit(lang).cast("string"))


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(corpus(spark, range(600)), corpus(spark, range(600)))


def test_gradients_match_finite_differences():
    inputs = to_embedding_indices([make_prose(12, seed).encode() for seed in range(4)])
    labels = np.array([True, False] * 2)
    noise = np.random.default_rng(1).normal(size=(2**19 + 1, 8))
    network = fit_text_cnn(inputs, labels, steps=0)
    network = replace(
        network, embeddings=noise / 4, filters=network.filters.astype(float)
    )

    def estimate_gradient(params, index):
        losses = []
        for delta in (1e-6, -2e-6):
            params[index] += delta
            losses.append(-np.log(abs(network.scores(inputs) - ~labels)).mean())
        params[index] += 1e-6
        return pytest.approx((losses[0] - losses[1]) / 2e-6, abs=1e-6)

    (filter_grads, bias_grads, output_grads, _), embedding_indices, embedding_grads = (
        network.gradients(inputs, labels)
    )
    assert filter_grads[17, 20] == estimate_gradient(network.filters, (17, 20))
    assert (bias_grads[3], output_grads[9]) == (
        estimate_gradient(network.filter_biases, 3),
        estimate_gradient(network.output, 9),
    )
    assert embedding_grads[embedding_indices == embedding_indices.flat[0]].sum(axis=0)[
        2
    ] == estimate_gradient(network.embeddings, (embedding_indices.flat[0], 2))


def test_pooled_activations_are_independent_of_chunking(model):
    for indices in to_embedding_indices(
        [insert_insults(make_prose(50, seed=1), seed=1).encode(), b"dimwit", b""]
    ):
        expected = model.network._strongest(indices)[0]
        assert all(
            model.network._strongest(indices, stride)[0]
            == pytest.approx(expected, abs=1e-5)
            for stride in (1, 7)
        )


def test_network_distinguishes_single_from_repeated_insults():
    def make_inputs(seeds):
        segment_lists = (
            [make_prose(15, 9 * seed + n) for n in range(4 if seed % 2 else 2)]
            for seed in seeds
        )
        return to_embedding_indices(
            [" dimwit ".join(segments).encode() for segments in segment_lists]
        )

    clean_inputs = to_embedding_indices(
        [make_prose(60, seed).encode() for seed in range(-400, 0)]
    )
    network = fit_text_cnn(
        make_inputs(range(200)) + clean_inputs,
        np.array([False, True] * 100 + [False] * 400),
    )
    assert (
        (network.scores(make_inputs(range(200, 300))) >= 0.5) == [False, True] * 50
    ).mean() >= 0.95


def test_classifies_unseen_documents_in_each_language(spark, model):
    assert set(model.thresholds) == {"en", "es"}
    assert (
        score_toxicity(corpus(spark, range(1000, 1200)), model)
        .where("flagged != (toxic = 1)")
        .count()
        == 0
    )


def test_detects_insults_case_insensitively_and_at_end_of_long_text(spark, model):
    long_text = make_prose(100_000, seed=1)
    texts = ["DIMWIT!", f"{long_text} (nitwit)", long_text, *EDGE_CASE_TEXTS]
    rows = collect_sorted(
        score_toxicity(with_language(documents(spark, texts), None), model)
    )
    assert [row.flagged for row in rows] == [True, True, *[False] * (len(texts) - 2)]
    assert all(0 <= row.score <= 1 for row in rows) and rows[3].score == rows[4].score


def test_language_affects_threshold_but_not_score(spark, model):
    (score,) = model.network.scores(to_embedding_indices([b"ba de fi"]))
    strict_model = replace(model, thresholds={"es": float(score)})
    rows = [
        score_toxicity(
            with_language(documents(spark, ["ba de fi"]), lang), strict_model
        ).first()
        for lang in ("es", "fr")
    ]
    assert [(row.score, row.threshold, row.flagged) for row in rows] == [
        (score, score, True),
        (score, 0.5, False),
    ]


def test_calibration_keeps_default_threshold_unless_errors_decrease():
    labels = np.array([False, False, True, True])
    assert calibrate_threshold(np.array([0.1, 0.2, 0.6, 0.9]), labels) == 0.5
    assert calibrate_threshold(np.array([0.0, 0.1, 0.3, 0.9]), labels) == pytest.approx(
        0.2
    )
    assert calibrate_threshold(np.full(4, 0.7), labels) == 0.5


def test_language_thresholds_count_every_row_and_require_both_classes(spark):
    rows = (
        [("es", 0.1, False)] * 30 + [("es", 0.3, True)] * 12 + [("es", 0.3, False)] * 11
    )
    rows += [("en", 0.7, False)] * 12 + [("en", 0.7, True)] * 11 + [("en", 0.9, True)]
    rows += (
        [("fr", 0.1, False)] * 50
        + [("fr", 0.2, True)] * 9
        + [(None, 0.1, False), (None, 0.2, True)] * 20
    )
    scored_df = create_small_dataframe(
        spark, rows, "lang string, score double, toxic boolean"
    )
    assert calibrate_language_thresholds(scored_df) == pytest.approx(
        {"es": 0.2, "en": 0.8}
    )
    assert calibrate_language_thresholds(scored_df.limit(0)) == {}


def test_training_sample_limit_does_not_apply_to_calibration(spark):
    corpus_df = corpus(spark, range(600))
    assert set(
        fit_toxicity_model(corpus_df, corpus_df, SampleLimit(8, 1 << 20)).thresholds
    ) == {"en", "es"}


def test_language_does_not_affect_network_training(spark, model):
    null_lang_model = fit_toxicity_model(
        with_language(corpus(spark, range(600)), None), corpus(spark, range(600))
    )
    assert null_lang_model.thresholds == {} and np.array_equal(
        null_lang_model.network.embeddings, model.network.embeddings
    )


def test_flags_nothing_without_labels(spark):
    input_df = with_conflicting_columns(
        with_language(documents(spark, ["dimwit"] * 2, [None, None]), "en"),
        "Score",
        "flagged",
        "label",
    )
    untrained_model = fit_toxicity_model(input_df, corpus(spark, []))
    result_df = score_toxicity(input_df, untrained_model)
    assert_conflicting_columns_preserved(result_df)
    assert [row.flagged for row in result_df.collect()] == [False, False]
    assert score_toxicity(corpus(spark, []), untrained_model).collect() == []


def test_held_out_labels_do_not_leak_into_scores(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_table(spark, tiny_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    baseline_rows, flipped_rows = (
        collect_sorted(queries.document_toxicity(spark, data_dir))
        for data_dir in (tiny_dir, str(tmp_path))
    )
    assert baseline_rows == flipped_rows


def test_held_out_predictions_match_labels(spark, large_dir):
    scored_df = queries.document_toxicity(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
