"""Single-pass weighted least squares using tall-skinny QR (TSQR).

Any set of rows can be reduced to a small triangular matrix, the R factor of its QR decomposition,
with the same least-squares solution. These factors can be stacked and factorised again.
Spark computes one per group, so a single scan supports the full fit and every fit that holds out a
state or a fold. The normal equations would allow this too, but lose twice as many digits when one
very large household makes the member count features nearly collinear.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import literal
from areastat.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_GROUPS = 10_000

# Variation below this fraction of a feature's magnitude is treated as rounding noise.
_EPSILON = 1e-12


class LinearFit(NamedTuple):
    """An intercept and one coefficient per feature, on the feature's original scale."""

    constant: float
    coefficients: dict[str, float]


def prediction_expr(fit: LinearFit | None) -> str:
    """Return SQL for a row's fitted value; null if ``fit`` is None or any feature is null."""
    if fit is None:
        return "double(NULL)"
    terms = (
        f"{literal(coefficient)} * {feature}"
        for feature, coefficient in fit.coefficients.items()
    )
    return f"({' + '.join([literal(fit.constant), *terms])})"


@dataclass(frozen=True)
class TriangularFactors:
    """Per-group row counts and R factors over the intercept, feature and target columns."""

    features: Sequence[str]
    groups: dict[Any, tuple[int, np.ndarray]]

    @classmethod
    def of(
        cls,
        frame: DataFrame,
        group_col: str,
        features: Sequence[str],
        target: str,
        weight: str = "weight",
    ) -> Self:
        """Compute factors from non-null columns. ``group_col`` must have low cardinality, such as states or folds."""
        terms = [
            f"sqrt({weight}) * {term} AS term_{index}"
            for index, term in enumerate(["1", *features, target])
        ]
        weighted_df = frame.selectExpr(f"{group_col} AS key", "1L AS rows", *terms)
        factors_df = (
            weighted_df.mapInPandas(_triangularize_batches, weighted_df.schema)
            .repartition("key")
            .mapInPandas(_triangularize_batches, weighted_df.schema)
        )
        rows_by_key: dict[Any, list] = {}
        for key, *row in factors_df.orderBy("key").take(MAX_GROUPS * len(terms) + 1):
            rows_by_key.setdefault(key, []).append(row)
        if len(rows_by_key) > MAX_GROUPS:
            raise ValueError(f"{group_col} has more than {MAX_GROUPS} values.")
        return cls(
            features,
            {
                key: (sum(n for n, *_ in rows), np.array(rows)[:, 1:])
                for key, rows in rows_by_key.items()
            },
        )

    def without(self, keys: Collection[Any]) -> Self:
        """Return a copy that excludes the given groups."""
        return type(self)(
            self.features,
            {key: group for key, group in self.groups.items() if key not in keys},
        )

    @property
    def rows(self) -> int:
        """The total number of input rows across all groups."""
        return sum(count for count, _ in self.groups.values())

    def fit(self) -> LinearFit | None:
        """Fit an unregularised model on all groups, or return None if there are no rows.

        Constant features get a coefficient of 0, and collinear features share their effect.
        """
        if not self.groups:
            return None
        r_factor = np.linalg.qr(
            np.vstack([matrix for _, matrix in self.groups.values()]), mode="r"
        )
        # The intercept is the first column, so R's first row encodes the means and the rest the deviations from them.
        means = r_factor[0, 1:] / r_factor[0, 0]
        deviations = r_factor[1:, 1:]
        scale = np.linalg.norm(deviations[:, :-1], axis=0)
        has_variance = scale > _EPSILON * np.abs(r_factor[0, 1:-1])
        standardised = deviations[:, :-1][:, has_variance] / scale[has_variance]
        slopes = np.zeros(len(self.features))
        slopes[has_variance] = (
            np.linalg.lstsq(standardised, deviations[:, -1], rcond=_EPSILON)[0]
            / scale[has_variance]
        )
        intercept = float(means[-1] - slopes @ means[:-1])
        return LinearFit(
            intercept, dict(zip(self.features, slopes.tolist(), strict=True))
        )


def _triangularize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce the rows of each ``key`` to their R factor, storing the total ``rows`` count on its first row."""
    r_factors: dict[Any, np.ndarray] = {}
    counts: dict[Any, int] = {}
    terms: list[str] = []
    for batch in batches:
        terms = list(batch.columns[2:])
        for key, group in batch.groupby("key"):
            previous_factor = r_factors.get(key, np.empty((0, len(terms))))
            r_factors[key] = np.linalg.qr(
                np.vstack([previous_factor, group[terms]]), mode="r"
            )
            counts[key] = counts.get(key, 0) + group["rows"].sum()
    for key, r_factor in r_factors.items():
        row_counts = [counts[key], *[0] * (len(r_factor) - 1)]
        yield pd.DataFrame(
            {
                "key": key,
                "rows": row_counts,
                **dict(zip(terms, r_factor.T, strict=True)),
            }
        )


def error_metrics(actual: str, predicted: str, weight: str = "1D") -> dict[str, Column]:
    """Return aggregates for mape, rmse, mae and r2 over rows with a prediction; null where undefined.

    MAPE excludes rows whose actual value is 0.
    """
    scored_weight = f"IF({predicted} IS NULL, NULL, {weight})"
    error = f"({predicted} - {actual})"
    scored_actual = f"IF({predicted} IS NULL, NULL, {actual})"
    ss_res = f"sum({weight} * {error} * {error})"
    ss_tot = f"sum({scored_weight} * {actual} * {actual}) - pow(sum({scored_weight} * {actual}), 2) / sum({scored_weight})"
    mae = f"sum({weight} * abs({error})) / sum({scored_weight})"
    relative_error_sum = f"sum({weight} * abs(try_divide({error}, {actual})))"
    return {
        "mape": F.expr(
            f"try_divide(100D * {relative_error_sum}, sum(IF({actual} = 0, 0, {scored_weight}))) AS mape"
        ),
        # When all errors are equal, rounding could otherwise put RMSE slightly below MAE.
        "rmse": F.expr(
            f"greatest(sqrt({ss_res} / sum({scored_weight})), {mae}) AS rmse"
        ),
        "mae": F.expr(f"{mae} AS mae"),
        "r2": F.expr(
            f"IF(min({scored_actual}) < max({scored_actual}), 1 - try_divide({ss_res}, {ss_tot}), NULL) AS r2"
        ),
    }
