"""Shared training utilities for the model-based filters: size-limited sampling of labelled documents and an optimiser."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.llm.frames import drop_materialised, materialise


class SampleLimit(NamedTuple):
    """Per-class limits on a binary classifier's training sample. Texts that do not fit are skipped, not truncated."""

    documents: int
    text_bytes: int


def held_out() -> Column:
    """Return whether ``doc_id`` is in the fixed 20% of ids whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, sample_limit: SampleLimit
) -> pa.Table:
    """Return a deterministic random sample, stratified by class, with ``text`` as bytes and ``label`` as a boolean.

    Null ids and labels are dropped. Rows are deduplicated by id, keeping the maximum label and text.
    """
    doc_labels = (
        labels.join(documents.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max(F.col(label_col).cast("boolean")).alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    positives, negatives = (
        doc_labels.where(condition).orderBy("draw").limit(sample_limit.documents)
        for condition in ("label", "NOT label")
    )
    candidates = materialise(
        documents.select(
            "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
        )
        .join(F.broadcast(positives.union(negatives)), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("size", F.octet_length("text")),
        "sample",
    )
    remaining_bytes = {True: sample_limit.text_bytes, False: sample_limit.text_bytes}
    selected_keys = ["NULL"]
    for sample_key, label, size in sorted(
        candidates.select("draw", "label", "size").collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append(f"{sample_key}L")
    sample = (
        candidates.where(f"draw IN ({', '.join(selected_keys)})")
        .orderBy("draw")
        .toArrow()
    )
    drop_materialised(candidates)
    return sample


class Adam:
    """Gradient descent with an adaptive learning rate per parameter. Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for parameter, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
