import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from areastat.operators import regression
from areastat.operators.regression import (
    TriangularFactors,
    error_metrics,
    prediction_expr,
)
from areastat.operators.reshape import create_small_dataframe
from tests.support.brute_force import fit_weighted_least_squares


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=300),
            "b": rng.integers(0, 22, 300).astype(float),
            "fixed": 0.1,
        }
    )
    noise = rng.normal(size=300)
    return pdf.assign(
        twice_a=2 * pdf.a,
        y=3 + 2 * pdf.a - 0.5 * pdf.b + noise,
        weight=rng.uniform(1, 9, 300),
        part=pdf.index % 3,
    )


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows))


def test_excluding_groups_matches_refitting_without_them(frame, rows):
    factors = TriangularFactors.of(frame, "part", ["a", "b"], "y")
    for holdout_groups in ((), (0,), (1, 2)):
        train_pdf = rows[~rows.part.isin(holdout_groups)]
        fit = factors.without(holdout_groups).fit()
        assert factors.without(holdout_groups).rows == len(train_pdf)
        assert [fit.constant, *fit.coefficients.values()] == pytest.approx(
            fit_weighted_least_squares(train_pdf, ["a", "b"], "y")
        )
    assert factors.without({0, 1, 2}).fit() is None


def test_fit_handles_constant_and_collinear_features(frame, rows):
    fit = TriangularFactors.of(frame, "part", ["a", "fixed", "twice_a", "b"], "y").fit()
    intercept, coef_a, coef_b = fit_weighted_least_squares(rows, ["a", "b"], "y")
    assert fit.coefficients["fixed"] == 0
    assert [
        row[0] for row in frame.selectExpr(prediction_expr(fit)).collect()
    ] == pytest.approx((intercept + coef_a * rows.a + coef_b * rows.b).tolist())


def test_fit_is_numerically_stable_with_extreme_feature_values(frame):
    outliers_df = frame.withColumns(
        {"a": F.expr("IF(part = 0, 3e7, a)"), "b": F.expr("IF(part = 0, 5e7, b)")}
    )
    noiseless_df = outliers_df.withColumn("y", F.expr("7 + 5 * a - 3 * b")).repartition(
        5
    )
    fit = TriangularFactors.of(noiseless_df, "part", ["a", "b"], "y").fit()
    assert [fit.constant, *fit.coefficients.values()] == pytest.approx([7, 5, -3])


def test_single_row_gives_intercept_only_fit(frame, rows):
    fit = TriangularFactors.of(frame.limit(1), "part", ["a", "b"], "y").fit()
    assert fit == (pytest.approx(rows.y[0]), {"a": 0, "b": 0})


def test_rejects_too_many_groups(monkeypatch, frame):
    monkeypatch.setattr(regression, "MAX_GROUPS", 2)
    with pytest.raises(ValueError, match="more than 2"):
        TriangularFactors.of(frame, "part", ["a"], "y")


def test_metrics_skip_missing_predictions_and_zero_actuals(spark):
    df = create_small_dataframe(
        spark,
        [(10.0, 12.0, 1.0), (0.0, 1.0, 3.0), (50.0, None, 9.0)],
        "y double, p double, w double",
    )
    metrics = error_metrics("y", "p", "w").values()
    assert df.agg(*metrics).first().asDict() == pytest.approx(
        dict(mape=20, rmse=1.75**0.5, mae=1.25, r2=1 - 7 / 75)
    )
    assert df.where("y = 0").agg(*metrics).first().asDict() == dict(
        mape=None, rmse=1, mae=1, r2=None
    )
