"""Expected row counts for the warehouse tables, computed from the raw layer alone.

The counts share the code lists and the number parser with the transformations, but none of their steps, so a
transformation that drops or duplicates rows cannot also change its expected count.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.census.areas import LEVEL_LABELS, MIN_WOMEN_ANALYSED
from areastat.concurrency import run_concurrently
from areastat.directory.listings import SUPPORT_CODES, TYPE_BY_CODE
from areastat.functions.expressions import literals
from areastat.functions.text import to_count, to_number
from areastat.sources.tables import REASON_COLUMNS
from areastat.surveys.microdata import ACTIVITY_STATUSES, SEXES
from areastat.surveys.time_use import AGE_EDGES, CARE_ACTIVITIES, UNPAID_ACTIVITIES


def expected_row_counts(
    spark: SparkSession, raw_tables: Mapping[str, DataFrame]
) -> dict[str, int]:
    """Return the expected row count of every curated and indicator table, keyed by table name."""
    directory = raw_tables["establishments"].select(
        "id",
        "edicion",
        "cve_ent",
        F.expr("trim(codigo_act) AS code"),
        F.expr("cve_ent || lpad(trim(cve_mun), 3, '0') AS municipality"),
        F.expr("nullif(trim(cve_loc), '') || nullif(trim(ageb), '') AS tract"),
        (
            (F.abs(to_number("latitud")) <= 90) & (F.abs(to_number("longitud")) <= 180)
        ).alias("on_the_globe"),
    )
    latest_edition, num_editions = directory.selectExpr(
        "max(edicion)", "count(DISTINCT edicion)"
    ).first()
    current_directory = directory.where(F.col("edicion") == latest_edition)
    count_dfs = (
        _expected_facility_counts(current_directory),
        _expected_history_counts(directory, num_editions),
        raw_tables["census"].selectExpr(
            f"count_if(nom_loc IN ({literals(LEVEL_LABELS.values())})) AS census_areas"
        ),
        _expected_tract_counts(raw_tables["census"], current_directory),
        _expected_time_use_counts(raw_tables["time_use"]),
        _expected_theme_counts(raw_tables["carer_survey"]),
    )
    rows = run_concurrently(spark, *(df.first for df in count_dfs))
    return {name: count for row in rows for name, count in row.asDict().items()}


def _expected_facility_counts(current_directory: DataFrame) -> DataFrame:
    return current_directory.where(f"code IN ({literals(TYPE_BY_CODE)})").selectExpr(
        "count(DISTINCT id) AS care_facilities",
        "count(DISTINCT id) FILTER (WHERE on_the_globe AND tract IS NOT NULL) AS facility_map_layer",
    )


def _expected_history_counts(directory: DataFrame, num_editions: int) -> DataFrame:
    area_count_expr = "count(DISTINCT cve_ent) + count(DISTINCT municipality)"
    support_facilities = directory.where(f"code IN ({literals(SUPPORT_CODES)})")
    return support_facilities.selectExpr(
        f"({area_count_expr}) * {num_editions * len(SUPPORT_CODES)} AS supply_history"
    )


def _expected_tract_counts(
    census: DataFrame, current_directory: DataFrame
) -> DataFrame:
    areas = census.selectExpr(
        "*", "entidad || mun AS municipality", "loc || ageb AS tract"
    )
    women = F.try_subtract(to_count("p_15ymas_f"), to_count("p_60ymas_f"))
    dependants = F.try_add(
        F.try_add(to_count("p_0a2"), to_count("p_3a5")), to_count("pcdisc_mot2")
    )
    known_municipalities = areas.where(
        F.col("nom_loc") == LEVEL_LABELS["municipality"]
    ).selectExpr("municipality", "true AS known")
    return (
        areas.where(F.col("nom_loc") == LEVEL_LABELS["tract"])
        .where((women >= MIN_WOMEN_ANALYSED) & dependants.isNotNull())
        .join(
            current_directory.where("on_the_globe")
            .select("municipality", "tract")
            .distinct(),
            ["municipality", "tract"],
        )
        .join(known_municipalities, "municipality", "left")
        .selectExpr(
            "count(*) AS tract_support_access",
            "count(DISTINCT municipality) FILTER (WHERE known) AS municipality_summary",
        )
    )


def _expected_time_use_counts(survey: DataFrame) -> DataFrame:
    respondents = survey.where(to_number("fac_per") > 0).select(
        "cve_ent",
        F.expr("trim(sexo) AS sex"),
        F.expr("trim(cond_aee) AS status"),
        to_number("edad").alias("age"),
    )
    age_band_expr = " + ".join(f"int(age > {edge})" for edge in AGE_EDGES)
    demographics = respondents.where(f"sex IN ({literals(SEXES)})").selectExpr(
        "cve_ent", "sex", "status", f"{age_band_expr} AS band"
    )
    return demographics.distinct().selectExpr(
        f"{len(CARE_ACTIVITIES)} * (count(DISTINCT cve_ent, sex) + count(DISTINCT sex)) AS time_use_activity_table",
        f"{len(UNPAID_ACTIVITIES)} * count(DISTINCT cve_ent) FILTER (WHERE sex = '2') AS time_use_gender_gap",
        "count(DISTINCT cve_ent, sex) FILTER (WHERE status = '1') AS double_workday",
        f"""count(DISTINCT cve_ent, band) FILTER (WHERE sex = '2' AND band NOT IN (0, {len(AGE_EDGES)}))
          + count(DISTINCT cve_ent, status) FILTER (WHERE sex = '2' AND status IN ({literals(ACTIVITY_STATUSES)}))
          AS women_care_by_group""",
    )


def _expected_theme_counts(survey: DataFrame) -> DataFrame:
    women = survey.where(to_number("fac_cui") > 0).where("trim(sexo) = '2'")
    return women.selectExpr(
        f"""count(DISTINCT nullif(trim(p6_42), '')) + count(DISTINCT nullif(trim(p6_46), ''))
          + IF(count_if(trim(p6_42) = '2') > 0, {len(REASON_COLUMNS)}, 0) + IF(count(*) > 0, 2, 0)
          AS carer_survey_themes"""
    )
