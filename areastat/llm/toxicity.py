"""Flag toxic documents using a convolutional classifier and per-language thresholds.

The score depends only on the text. A classifier rarely performs equally well in all languages, so the decision
threshold is calibrated per language. The network is trained on a size-limited sample; the thresholds are calibrated
on a fixed 20% split of all labelled documents, which has no size limit and is excluded from training.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.llm.frames import broadcast, with_python_columns
from areastat.llm.text_cnn import TextCnn, to_embedding_indices, fit_text_cnn
from areastat.llm.training import SampleLimit, sample_labelled_documents
from areastat.llm.words import chain, mix64, rolling_reduce

DEFAULT_THRESHOLD = 0.5
TRAINING_SAMPLE_LIMIT = SampleLimit(documents=4000, text_bytes=16 << 20)
# A language needs this many calibration documents per class to get its own threshold.
MIN_CALIBRATION_DOCUMENTS = 10

_CALIBRATION_MODULUS = 5
_SCORE_DECIMALS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """The trained network and the threshold of each calibrated language."""

    network: TextCnn
    thresholds: dict[str, float]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
) -> ToxicityModel:
    """Train on a sample, capped by ``sample_limit``, of the documents whose ``toxic`` is 0 or 1 in ``labels``.

    20% of the ids are held out to calibrate thresholds by ``lang``, unless that split has too few labels for even one
    language. The language is not used in training. Null ids and labels are dropped, and an id with several labels
    takes the maximum. With no labels, nothing is flagged.
    """
    is_calibration = (
        F.pmod(
            F.xxhash64(F.lit("calibration"), F.col("doc_id").cast("long")),
            F.lit(_CALIBRATION_MODULUS),
        )
        == 0
    )
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    calibration_labels = (
        valid_labels.where(is_calibration)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    if (
        min(
            calibration_labels.selectExpr(
                "count_if(toxic)", "count_if(NOT toxic)"
            ).first()
        )
        < MIN_CALIBRATION_DOCUMENTS
    ):
        return ToxicityModel(_fit_network(documents, valid_labels, sample_limit), {})
    network = _fit_network(documents, valid_labels.where(~is_calibration), sample_limit)
    scored = score_toxicity(
        documents.where(is_calibration), ToxicityModel(network, {})
    ).select("doc_id", "lang", "score")
    return ToxicityModel(
        network,
        calibrate_language_thresholds(scored.join(calibration_labels, "doc_id")),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), the ``threshold`` for the row's ``lang``, and ``flagged``, without a shuffle.

    A score at or above the threshold is flagged. Null and uncalibrated languages use the default threshold. Null and
    empty texts get the same score, long texts are not truncated, and rows are scored independently, including
    duplicates. Other columns pass through unless they share a name with an output column.
    """
    broadcast_network = broadcast(documents.sparkSession, model.network)

    def score_batch(texts: Sequence[bytes]) -> dict:
        return {"score": broadcast_network.value.scores(to_embedding_indices(texts))}

    language_thresholds = (
        F.when(F.col("lang") == language, threshold)
        for language, threshold in model.thresholds.items()
    )
    return (
        with_python_columns(documents, score_batch, "score double")
        .withColumn(
            "threshold", F.coalesce(*language_thresholds, F.lit(DEFAULT_THRESHOLD))
        )
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )


def calibrate_language_thresholds(scored: DataFrame) -> dict[str, float]:
    """Calibrate a threshold from ``score`` and ``toxic`` for each ``lang`` with enough rows in both classes.

    All rows are used. Only one histogram per eligible language, at most about 200 counts, is collected to the driver.
    """
    bins = scored.groupBy(
        "lang", F.round("score", _SCORE_DECIMALS).alias("score"), "toxic"
    ).count()
    min_class_count = F.expr(
        "least(sum(if(toxic, count, 0)), sum(if(toxic, 0, count))) AS fewest"
    )
    histograms = bins.groupBy("lang").agg(
        F.collect_list(F.struct("score", "toxic", "count")), min_class_count
    )
    eligible = histograms.where(
        f"lang IS NOT NULL AND fewest >= {MIN_CALIBRATION_DOCUMENTS}"
    )
    return {
        language: calibrate_threshold(*map(np.array, zip(*histogram)))
        for language, histogram, _ in sorted(eligible.collect())
    }


def calibrate_threshold(
    scores: np.ndarray, toxic: np.ndarray, counts: np.ndarray | int = 1
) -> float:
    """Return the threshold that misclassifies the fewest documents, breaking ties by distance to the default."""
    unique_scores = np.unique(scores)
    candidates = np.append(
        (unique_scores[1:] + unique_scores[:-1]) / 2, DEFAULT_THRESHOLD
    )
    error_counts = (((scores >= candidates[:, None]) != toxic) * counts).sum(axis=1)
    return float(
        candidates[np.lexsort([abs(candidates - DEFAULT_THRESHOLD), error_counts])[0]]
    )


def _fit_network(
    documents: DataFrame, labels: DataFrame, sample_limit: SampleLimit
) -> TextCnn:
    """Train on a sample with near-duplicates removed, since they would make all their words look predictive."""
    sample = sample_labelled_documents(documents, labels, "toxic", sample_limit)
    texts = [
        indices
        for batch in sample.to_batches(256)
        for indices in to_embedding_indices(batch["text"].to_pylist())
    ]
    deduplicated = {
        (_min_trigram_hash(indices), toxic): indices
        for indices, toxic in zip(texts, sample["label"].to_pylist())
    }
    return fit_text_cnn(
        list(deduplicated.values()),
        np.array([toxic for _, toxic in deduplicated], bool),
    )


def _min_trigram_hash(indices: np.ndarray) -> int:
    """Return the MinHash of a text's word trigrams, which near-duplicates are likely to share."""
    return int(rolling_reduce(mix64(indices[0]), 3, chain).min())
