"""Classify pages by URL: apply explicit rules first, then fall back to logistic regression on character n-grams.

URL parsing, rule matching and scoring are row-level Spark expressions, so no shuffle is needed.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.llm.columns import index_range, let
from areastat.llm.frames import nest_rows, materialise, unnest_rows, with_struct_fields

ALLOW, BLOCK = "allow", "block"
GRAM_SIZES = (3, 4, 5)
NUM_BUCKETS = 1 << 20


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic model: the log-odds of blocking a URL are ``intercept`` plus the weights of its n-gram hash buckets."""

    weights: dict[int, float]
    intercept: float
    buckets: int = NUM_BUCKETS

    def score(self, host: Column, path: Column) -> Column:
        """Return the block probability. The weights, at most one per bucket, are a literal hash table in the query plan."""
        slots: list[dict[int, float]] = [{} for _ in range(len(self.weights) // 2 + 1)]
        for bucket, weight in self.weights.items():
            slots[bucket % len(slots)][bucket] = weight
        weight_table = F.from_json(
            F.lit(json.dumps(slots)), "array<map<string, double>>"
        ).cast("array<map<int, double>>")

        def add_weight(log_odds: Column, bucket: Column) -> Column:
            return log_odds + F.coalesce(
                weight_table[bucket % len(slots)][bucket], F.lit(0.0)
            )

        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    _features(host, path, self.buckets),
                    F.lit(self.intercept),
                    add_weight,
                )
            )
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's host, with ASCII letters lowercased, and its path.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``.
    """
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return (
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        path,
    )


def fit_url_model(
    labelled_urls: DataFrame, n_buckets: int = NUM_BUCKETS, reg_param: float = 0.002
) -> UrlModel:
    """Train on the columns ``url`` and ``blocked`` (boolean or 0/1). Rows where either is null are dropped.

    Duplicate rows add weight. With no examples the model blocks nothing, and with one class it always predicts that class.
    """
    features = _features(*parse_host_and_path(F.col("url")), n_buckets).cast(
        "array<string>"
    )
    valid_rows = labelled_urls.where("url IS NOT NULL AND blocked IS NOT NULL")
    examples = materialise(
        valid_rows.select(
            features.alias("grams"), F.col("blocked").cast("double").alias("label")
        ),
        "urls",
    )
    if examples.isEmpty():
        return UrlModel({}, float("-inf"), n_buckets)
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", vocabSize=n_buckets
    ).fit(examples)
    elastic_net = LogisticRegression(
        regParam=reg_param, elasticNetParam=0.3, standardization=False, maxIter=30
    )
    model = elastic_net.fit(vectorizer.transform(examples))
    weights = zip(
        map(int, vectorizer.vocabulary),
        model.coefficients.toArray().tolist(),
        strict=True,
    )
    return UrlModel(
        {bucket: weight for bucket, weight in weights if weight},
        model.intercept,
        n_buckets,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify the ``url`` column, adding ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``.

    The longest matching rule takes precedence, with ties going to the first listed. If none matches, ``rule`` is null
    and the URL is blocked when its score is at least ``threshold``. Null or malformed URLs are scored with an empty
    host and path; long URLs are not truncated. Rows are classified independently, including duplicates. Other columns
    pass through unless they share a name with an output column.
    """
    host, path = parse_host_and_path(F.col("url"))
    parsed = nest_rows(pages, host=host, path=path)

    matched_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.name)):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = F.when(is_match, rule_struct).otherwise(matched_rule)

    def classify(score: Column) -> Column:
        verdict = F.coalesce(
            matched_rule["verdict"], F.when(score >= threshold, BLOCK).otherwise(ALLOW)
        )
        return F.struct(
            matched_rule["name"].alias("rule"),
            score.alias("block_score"),
            verdict.alias("verdict"),
        )

    classified = with_struct_fields(
        parsed, let(model.score(F.col("host"), F.col("path")), classify)
    )
    return unnest_rows(classified, "host", "path", "rule", "block_score", "verdict")


def _features(host: Column, path: Column, n_buckets: int) -> Column:
    """Return the distinct n-gram hash buckets of host and path, each padded with boundary markers and hashed separately."""

    def hash_field(field: str, value: Column) -> Column:
        def hash_ngrams(characters: Column, size: int) -> Column:
            def hash_ngram_at(start: Column) -> Column:
                return F.pmod(
                    F.hash(F.lit(field), *(characters[start + n] for n in range(size))),
                    F.lit(n_buckets),
                )

            return F.transform(
                index_range(F.greatest(F.size(characters) - size + 1, F.lit(0))),
                hash_ngram_at,
            )

        padded = F.split(F.concat(F.lit("^^"), value, F.lit("$")), "")
        return let(
            padded,
            lambda characters: F.concat(
                *(hash_ngrams(characters, size) for size in GRAM_SIZES)
            ),
        )

    return F.array_distinct(
        F.concat(hash_field("host", host), hash_field("path", path))
    )
