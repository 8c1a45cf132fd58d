"""Small-area estimation of care hours for tracts, where the time-use sample is too small for direct estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import literal
from areastat.functions.territory import explode_areas, explode_scopes
from areastat.functions.weighted import weighted_mean
from areastat.model.covariates import compute_census_covariates
from areastat.operators.quantiles import Quantile, exact_quantiles
from areastat.operators.regression import LinearFit, prediction_expr
from areastat.operators.reshape import to_long
from areastat.workspace import materialize

# Benchmarks for valuing unpaid hours: a full-time week, and a home carer's daily minimum wage in pesos.
FULL_TIME_HOURS = 40
DAILY_MINIMUM_WAGE = 342.47
HOURS_PER_WORKING_DAY = 8


def calibration(
    state_rows: DataFrame, women: DataFrame, fit: LinearFit | None
) -> DataFrame:
    """Compute each state's calibration factor: survey mean hours divided by the prediction from its census totals."""
    survey_means = women.groupBy("state_key").agg(
        weighted_mean("hours").alias("survey_hours")
    )
    return (
        compute_census_covariates(state_rows, "state_key")
        .join(survey_means, "state_key", "left")
        .selectExpr(
            "state_key", "survey_hours", f"{prediction_expr(fit)} AS model_hours"
        )
        .selectExpr("*", "try_divide(survey_hours, model_hours) AS factor")
    )


def estimate_tract_hours(
    access: DataFrame, covariates: DataFrame, factors: DataFrame, fit: LinearFit | None
) -> DataFrame:
    """Estimate calibrated weekly care hours per woman and in total for each analysed tract; null if not estimable."""
    # Safe to broadcast: one row per state, and state keys have only two digits.
    state_factors = F.broadcast(factors.select("state_key", "factor"))
    return (
        access.join(
            covariates.selectExpr(
                "tract_key", "imputed", f"{prediction_expr(fit)} AS predicted"
            ),
            "tract_key",
        )
        .join(state_factors, "state_key", "left")
        .withColumn(
            "hours_per_woman",
            F.expr("IF(predicted * factor < 0, 0D, predicted * factor)"),
        )
        .selectExpr(
            "tract_key",
            "state_key",
            "municipality_key",
            "women_15_59",
            "hours_per_woman",
            "floor(hours_per_woman * women_15_59 + 0.5D) AS total_hours",
            "high_load",
            "unsupported",
            "imputed",
        )
    )


def compute_valuation(
    hours: DataFrame, daily_wage: float = DAILY_MINIMUM_WAGE
) -> DataFrame:
    """Value estimated hours per state and municipality as jobs and wages, for three overlapping tract subsets."""
    tracts = hours.where("hours_per_woman IS NOT NULL").withColumn(
        "area_key", explode_areas()
    )
    subsets = {
        "all": ["true"],
        "high_load": ["high_load"],
        "unsupported": ["unsupported"],
    }
    totals = (
        to_long(
            tracts,
            ["area_key", "women_15_59", "hours_per_woman", "total_hours"],
            ("subset", "member"),
            subsets,
        )
        .groupBy("area_key", "subset")
        .agg(
            F.expr("count_if(member) AS tracts"),
            F.expr("sum(IF(member, women_15_59, 0)) AS women"),
            F.expr("sum(IF(member, total_hours, 0)) AS total_hours"),
            weighted_mean("hours_per_woman", "women_15_59", where="member").alias(
                "hours_per_woman"
            ),
        )
    )
    return totals.selectExpr(
        "*",
        f"total_hours / {FULL_TIME_HOURS} AS full_time_jobs",
        f"total_hours * {literal(float(daily_wage))} / {HOURS_PER_WORKING_DAY} AS weekly_value",
    )


def compute_diagnostics(hours: DataFrame, access: DataFrame) -> DataFrame:
    """Compute the range of the estimates and their correlation with the census care load, per state and nationally."""
    estimates = materialize(
        hours.where("hours_per_woman IS NOT NULL")
        .join(access.select("tract_key", "care_load"), "tract_key")
        .selectExpr("state_key", "hours_per_woman AS hours", "care_load", "imputed")
    )
    has_variance = "min(hours) < max(hours) AND min(care_load) < max(care_load)"
    correlation = "try_divide(covar_pop(hours, care_load), stddev_pop(hours) * stddev_pop(care_load))"
    scope_stats = exact_quantiles(
        estimates.withColumn("scope", explode_scopes()),
        ["scope"],
        {"median_hours": Quantile("hours")},
        F.expr("count(*) AS tracts"),
        F.expr("count_if(imputed) AS imputed_tracts"),
        F.expr("min(hours) AS min_hours"),
        F.expr("max(hours) AS max_hours"),
        F.expr(f"IF({has_variance}, {correlation}, NULL) AS load_correlation"),
    )
    return scope_stats.select(
        "scope",
        "tracts",
        "imputed_tracts",
        "min_hours",
        "median_hours",
        "max_hours",
        "load_correlation",
    )
