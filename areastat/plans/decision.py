"""Pipeline building a per-state decision summary from supply history, forecasts, the hours model and the appraisal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.appraisal.what_if import find_break_even_subsidy
from areastat.appraisal.zones import build_standard_scenarios
from areastat.concurrency import map_concurrently, run_concurrently
from areastat.functions.territory import extract_state_key
from areastat.model.small_area import compute_valuation
from areastat.operators.ordered import top_n_per_group
from areastat.plans.study import Study
from areastat.publishing import catalog
from areastat.publishing.store import ConstraintError, as_indicator, read_indicator_csv
from areastat.supply import history

TABLES = (
    catalog.SUPPLY_HISTORY,
    catalog.TRACT_CARE_HOURS,
    catalog.ZONE_PROGRAMME_APPRAISAL,
    catalog.SUPPLY_FORECAST_TABLE,
    catalog.MODEL_VALIDATION_TABLE,
    catalog.CARE_HOURS_REGRESSION,
)


def run(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write six tables under ``csv``, load those files into typed tables under ``indicator``, and summarise them."""
    study = Study.open(spark, input_dir)
    # The random forests are the slowest step and depend on ``women``, so read the survey and directory concurrently.
    supply, facilities, _ = study.together(
        "supply_history", "stored_facilities", "women"
    )
    require_current_history(supply, facilities)

    def publish(spec: catalog.TableSpec) -> DataFrame:
        table = as_indicator(getattr(study, spec.name), spec)
        table.write_csv(f"{output_dir}/csv")
        reloaded_table = table._replace(
            frame=read_indicator_csv(spark, f"{output_dir}/csv", spec)
        )
        return reloaded_table.write_parquet(f"{output_dir}/indicator")

    supply, hours, appraisal, *_ = map_concurrently(spark, publish, TABLES)
    return build_state_summary(supply, hours, study.zones, appraisal)


def require_current_history(supply: DataFrame, facilities: DataFrame) -> None:
    """Raise ``ConstraintError`` unless the latest supply total matches the current directory's support facility count."""
    history_count, directory_count = run_concurrently(
        supply.sparkSession,
        lambda: history.get_latest_total(supply),
        facilities.where("is_support").count,
    )
    if history_count != directory_count:
        raise ConstraintError(
            f"The supply history ends in {history_count} facilities, but the directory has {directory_count}."
        )


def build_state_summary(
    supply: DataFrame, hours: DataFrame, zones: DataFrame, appraisal: DataFrame
) -> DataFrame:
    """Summarise each state's supply change, unpaid care hours and the programme appraisal for its largest zone."""
    supply_change = history.compute_overall_change(supply).where(
        f"series = '{history.TOTAL}'"
    )
    state_care_hours = (
        compute_valuation(hours)
        .groupBy(F.expr("area_key AS state_key"))
        .agg(
            F.expr(
                "max(IF(subset = 'all', try_divide(total_hours, women), NULL)) AS hours_per_woman"
            ),
            F.expr(
                "max(IF(subset = 'unsupported', total_hours, NULL)) AS unsupported_hours"
            ),
        )
    )
    return (
        hours.select("state_key")
        .distinct()
        .join(
            supply_change.withColumnRenamed("area_key", "state_key"),
            "state_key",
            "left",
        )
        .join(state_care_hours, "state_key", "left")
        .join(_largest_zones(zones, appraisal), "state_key", "left")
        .selectExpr(
            "state_key",
            "first_supply",
            "latest_supply",
            "change_pct",
            "hours_per_woman",
            "unsupported_hours",
            "municipality_key AS zone_key",
            "households_in_need",
            "realistic_npv",
            "expected_npv_with_review",
            "subsidy",
        )
    )


def _largest_zones(zones: DataFrame, appraisal: DataFrame) -> DataFrame:
    zones_with_state = zones.withColumn(
        "state_key", extract_state_key("municipality_key")
    )
    largest_zones = top_n_per_group(
        zones_with_state,
        ["state_key"],
        [F.desc("women"), "municipality_key"],
        1,
        "position",
    )
    npv_by_zone = appraisal.groupBy("municipality_key").agg(
        *(
            F.expr(
                f"max(IF(scenario = '{scenario}' AND indicator = '{indicator}', value, NULL)) AS {scenario}_{indicator}"
            )
            for scenario, indicator in (
                ("realistic", "npv"),
                ("expected", "npv_with_review"),
            )
        )
    )
    subsidies = find_break_even_subsidy(
        build_standard_scenarios(largest_zones).where(
            "scenario_id.scenario = 'realistic'"
        )
    )
    return largest_zones.join(npv_by_zone, "municipality_key", "left").join(
        subsidies.select("scenario_id.municipality_key", "subsidy"),
        "municipality_key",
        "left",
    )
