"""The model's eleven covariates, computed per female respondent and as area averages.

Only features that the census also publishes per tract are used, so that a linear model fitted on
individuals can be applied to area averages.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions.text import to_number
from areastat.functions.weighted import weighted_mean
from areastat.operators.quality import drop_incomplete_rows
from areastat.operators.quantiles import Quantile, exact_quantiles
from areastat.operators.reshape import to_long
from areastat.sources.tables import CENSUS_MEASURES
from areastat.surveys.microdata import ALL_CARE
from areastat.workspace import materialize

log = logging.getLogger(__name__)

_WOMEN_15_59 = "(p_15ymas_f - p_60ymas_f)"

# SQL expressions that derive each covariate from an area's census row. Census tracts cover urban areas only.
CENSUS_FORMULAS = {
    "children_0_5": "try_divide(p_0a2 + p_3a5, tothog)",
    "children_6_14": "try_divide(p_6a11 + p_12a14, tothog)",
    "elders_60": "try_divide(p_60ymas, tothog)",
    "disabled": "try_divide(pcdisc_mot2, tothog)",
    "household_size": "prom_ocup",
    "age_15_24": f"try_divide(p_15a17_f + p_18a24_f, {_WOMEN_15_59})",
    "age_50_59": f"try_divide({_WOMEN_15_59} - p_15a49_f, {_WOMEN_15_59})",
    "employed": "try_divide(pocupada_f, p_12ymas_f)",
    "school_years": "graproes_f",
    "female_head": "try_divide(phogjef_f, pobhog)",
    "urban": "1D",
}
COVARIATES = tuple(CENSUS_FORMULAS)

_HOUSEHOLD_COUNTS = (
    "children_0_5",
    "children_6_14",
    "elders_60",
    "disabled",
    "household_size",
)
_EMPLOYED = "double(status <=> 'employed')"


def build_women_features(
    all_respondents: DataFrame, households: DataFrame
) -> DataFrame:
    """Build care hours, weight and covariates for women aged 15 to 59. Drop incomplete rows and log the counts."""
    women = all_respondents.where("sex = 'women' AND age BETWEEN 15 AND 59")
    household_features = materialize(households.drop("state_key", "weight"))
    features = women.join(household_features, "household_key", "left").selectExpr(
        "person_key",
        "household_key",
        "state_key",
        "IF(weight > 0, weight, NULL) AS weight",
        f"{ALL_CARE} AS hours",
        *(f"double({name}) AS {name}" for name in _HOUSEHOLD_COUNTS),
        "double(age <= 24) AS age_15_24",
        "double(age >= 50) AS age_50_59",
        f"{_EMPLOYED} AS employed",
        "school_years",
        "double(female_head) AS female_head",
        "double(in_large_city) AS urban",
    )
    complete_cases = drop_incomplete_rows(features, ["weight", "hours", *COVARIATES])
    log.info(
        "Women aged 15 to 59: %d before and %d after dropping incomplete cases.",
        complete_cases.before,
        complete_cases.after,
    )
    return complete_cases.frame


def describe_features(women: DataFrame) -> DataFrame:
    """Compute the unweighted count, mean, standard deviation and range of care hours and each covariate."""
    statistics = {
        "women": "count",
        "mean_value": "avg",
        "std_value": "stddev_samp",
        "min_value": "min",
        "max_value": "max",
    }
    variables = ("hours", *COVARIATES)
    wide = women.agg(
        *(
            F.expr(f"{func}({name}) AS {func}_{name}")
            for name in variables
            for func in statistics.values()
        )
    )
    cols_by_variable = {
        name: [f"{func}_{name}" for func in statistics.values()] for name in variables
    }
    return to_long(wide, [], ("variable", *statistics), cols_by_variable)


def state_averages(
    women: DataFrame, respondents: DataFrame, households: DataFrame
) -> DataFrame:
    """Compute weighted mean hours and covariates per state, using the same base populations as the census."""
    women_means = women.groupBy("state_key").agg(
        *(
            weighted_mean(name).alias(name)
            for name in ("hours", "age_15_24", "age_50_59", "urban")
        )
    )
    household_means = households.groupBy("state_key").agg(
        *(weighted_mean(name).alias(name) for name in _HOUSEHOLD_COUNTS),
        weighted_mean("double(female_head)", "weight * household_size").alias(
            "female_head"
        ),
    )
    all_women_means = (
        respondents.where("sex = 'women' AND age >= 12")
        .groupBy("state_key")
        .agg(
            weighted_mean(_EMPLOYED).alias("employed"),
            weighted_mean("school_years", where="age >= 15").alias("school_years"),
        )
    )
    state_means = women_means.join(household_means, "state_key", "left").join(
        all_women_means, "state_key", "left"
    )
    return state_means.select("state_key", "hours", *COVARIATES)


def compute_census_covariates(area_rows: DataFrame, *keys: str) -> DataFrame:
    """Compute the covariates from census total rows, without imputing missing values."""
    measures = area_rows.withColumns(
        {name: to_number(name) for name in CENSUS_MEASURES}
    )
    return measures.selectExpr(
        *keys, *(f"{formula} AS {name}" for name, formula in CENSUS_FORMULAS.items())
    )


def tract_covariates(tract_rows: DataFrame, access: DataFrame) -> DataFrame:
    """Compute covariates for the analysed tracts, imputing suppressed values with the municipality median."""
    analysed_tracts = tract_rows.join(
        access.select("tract_key"), "tract_key", "left_semi"
    )
    raw_covariates = materialize(
        compute_census_covariates(analysed_tracts, "tract_key", "municipality_key")
    )
    medians = exact_quantiles(
        raw_covariates,
        ["municipality_key"],
        {f"median_{name}": Quantile(name) for name in COVARIATES},
    )
    return raw_covariates.join(materialize(medians), "municipality_key").selectExpr(
        "tract_key",
        *(f"coalesce({name}, median_{name}) AS {name}" for name in COVARIATES),
        f"{' OR '.join(f'{name} IS NULL' for name in COVARIATES)} AS imputed",
    )
