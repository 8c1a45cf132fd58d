"""Data quality metrics across all editions of the business directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import literal, sums
from areastat.functions.territory import explode_scopes, is_well_formed
from areastat.operators.joins import flag_key_exists
from areastat.operators.reshape import to_long

_SIX_DIGITS = literal(r"\A[0-9]{6}\z")

# Violation predicates for the rules that need only an establishment's own rows.
_ROW_RULES = {
    "repeated_id": "copies > 1",
    "bad_activity_code": "NOT valid_code",
    "short_municipality_code": "short_code",
    "bad_tract_key": "tract_key IS NULL",
    "not_located": "NOT located",
    "bad_listing_month": "NOT dated",
}

# 2^14 registers per HyperLogLog sketch give a standard error below 1%.
_SKETCH_BITS = 14


def count_rule_violations(listings: DataFrame, tracts: DataFrame) -> DataFrame:
    """Count checked establishments and violations per edition and rule."""
    establishments = (
        listings.select(
            "edition",
            "id",
            F.expr(f"coalesce(activity_code RLIKE {_SIX_DIGITS}, false) AS valid_code"),
            F.expr("length(municipality_code) < 3 AS short_code"),
            F.expr("lat IS NOT NULL AS located"),
            F.expr("listed_on IS NOT NULL AS dated"),
            F.when(is_well_formed("tract_key", "tract"), F.col("tract_key")).alias(
                "tract_key"
            ),
        )
        .groupBy(
            "edition", "id", "valid_code", "short_code", "located", "dated", "tract_key"
        )
        .agg(F.expr("count(*) AS copies"))
    )
    # Pre-aggregate so that a tract with many establishments joins to the census only once per edition.
    tract_counts = establishments.groupBy("edition", "tract_key").agg(
        F.expr("count(*) AS checked"),
        *(
            F.expr(f"count_if({predicate}) AS {rule}")
            for rule, predicate in _ROW_RULES.items()
        ),
    )
    edition_counts = (
        flag_key_exists(tract_counts, tracts, "tract_key", "known")
        .groupBy("edition")
        .agg(
            *sums("checked", *_ROW_RULES),
            F.expr(
                "sum(IF(tract_key IS NOT NULL AND NOT known, checked, 0)) AS unknown_tract"
            ),
        )
    )
    metrics_by_rule = {
        rule: ("checked", rule, f"{rule} = 0")
        for rule in (*_ROW_RULES, "unknown_tract")
    }
    return to_long(
        edition_counts,
        ["edition"],
        ("rule", "checked", "violations", "ok"),
        metrics_by_rule,
    )


def estimate_distinct_counts(listings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids and tracts per state, merging the HLL sketches for national totals."""
    sketch_exprs = (
        f"hll_sketch_agg({column}, {_SKETCH_BITS}) AS {column}"
        for column in ("id", "tract_key")
    )
    return (
        listings.groupBy("state_key")
        .agg(F.expr("count(*) AS row_count"), *map(F.expr, sketch_exprs))
        .withColumn("scope", explode_scopes())
        .groupBy("scope")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(id)) AS distinct_ids"),
            F.expr("hll_sketch_estimate(hll_union_agg(tract_key)) AS distinct_tracts"),
        )
    )
