"""Extract state, municipality and tract totals from the census file, which mixes five geographic levels.

Every value is read from the area's own total row. Higher levels include rural population and
suppressed values, so they are never aggregated from lower levels.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import literal, literals, recode
from areastat.functions.territory import extract_municipality_key, extract_state_key
from areastat.functions.text import trim_to_null, to_count, to_number
from areastat.operators.reshape import to_long
from areastat.sources.tables import CENSUS_MEASURES

# Labels in the census locality name column that identify the total row of each level.
LEVEL_LABELS = {
    "state": "Total de la entidad",
    "municipality": "Total del municipio",
    "tract": "Total AGEB urbana",
}

# Rates for tracts with fewer women are too volatile to compare.
MIN_WOMEN_ANALYSED = 100

LOAD_PERCENTILES = (10, 50, 75, 90)
_SKETCH_ACCURACY = 10_000


def filter_total_rows(
    census: DataFrame, levels: Iterable[str] = tuple(LEVEL_LABELS)
) -> DataFrame:
    """Return the total rows for the given levels, adding ``area_key``, ``geo_level`` and ``name``."""
    level_by_label = {LEVEL_LABELS[level]: level for level in levels}
    totals = census.where(f"nom_loc IN ({literals(level_by_label)})").withColumns(
        {
            "geo_level": recode("nom_loc", level_by_label),
            "nom_ent": trim_to_null("nom_ent"),
            "nom_mun": trim_to_null("nom_mun"),
        }
    )
    return totals.selectExpr(
        "*",
        """CASE geo_level WHEN 'state' THEN entidad WHEN 'municipality' THEN entidad || mun
           ELSE entidad || mun || loc || ageb END AS area_key""",
        "IF(geo_level = 'state', nom_ent, nom_mun) AS name",
    )


def _parse_count_columns(df: DataFrame, columns: str) -> DataFrame:
    return df.withColumns({column: to_count(column) for column in columns.split()})


def populations(totals: DataFrame) -> DataFrame:
    """Return population and household counts per area from ``filter_total_rows``. Suppressed values stay null."""
    count_columns = "pobtot p_0a2 p_3a5 p_60ymas pob65_mas pcon_disc pcdisc_mot2 p3a5_noa psinder tothog hogjef_f"
    return _parse_count_columns(totals, count_columns).selectExpr(
        "area_key",
        "geo_level",
        "name",
        "pobtot AS population",
        "try_add(p_0a2, p_3a5) AS children_0_5",
        "p_60ymas AS elders_60",
        "pob65_mas AS elders_65",
        "pcon_disc AS disabled",
        "pcdisc_mot2 AS self_care_disabled",
        "p3a5_noa AS out_of_school_3_5",
        "psinder AS uninsured",
        "tothog AS households",
        "hogjef_f AS female_headed",
    )


def care_load(totals: DataFrame) -> DataFrame:
    """Compute young children and people with a self-care disability per 100 women aged 15 to 59, and related shares."""
    count_columns = "p_15ymas_f p_60ymas_f p_0a2 p_3a5 pcdisc_mot2 hogjef_f tothog pe_inac_f p_12ymas_f"
    area_counts = _parse_count_columns(totals, count_columns).selectExpr(
        "*",
        "try_subtract(p_15ymas_f, p_60ymas_f) AS women_15_59",
        "try_add(try_add(p_0a2, p_3a5), pcdisc_mot2) AS dependants",
    )
    return area_counts.selectExpr(
        "area_key",
        "geo_level",
        "name",
        "women_15_59",
        "dependants",
        "try_divide(100D * dependants, women_15_59) AS care_load",
        "try_divide(100D * hogjef_f, tothog) AS pct_female_headed",
        "try_divide(100D * pe_inac_f, p_12ymas_f) AS pct_women_inactive",
    )


def at_level(areas: DataFrame, geo_level: str) -> DataFrame:
    """Filter areas to one geographic level, adding ``<level>_key`` and the keys of its parent levels."""
    key_columns = {"state_key": extract_state_key("area_key")}
    if geo_level != "state":
        key_columns["municipality_key"] = extract_municipality_key("area_key")
    if geo_level == "tract":
        key_columns["tract_key"] = F.expr("area_key")
    return (
        areas.where(f"geo_level = {literal(geo_level)}")
        .withColumns(key_columns)
        .drop("area_key", "geo_level")
    )


def analysed(tract_loads: DataFrame) -> DataFrame:
    """Keep tracts with a non-null care load and enough women for it to be comparable."""
    return tract_loads.where(
        f"women_15_59 >= {MIN_WOMEN_ANALYSED} AND care_load IS NOT NULL"
    )


def estimate_care_load_percentiles(tract_loads: DataFrame) -> DataFrame:
    """Compute approximate care load percentiles of the analysed tracts, per state and nationally."""
    fractions = literals(percentile / 100 for percentile in LOAD_PERCENTILES)
    percentiles_by_scope = (
        analysed(tract_loads)
        .rollup("state_key")
        .agg(
            F.expr("count(*) AS tracts"),
            F.expr(
                f"approx_percentile(care_load, array({fractions}), {_SKETCH_ACCURACY}) AS at"
            ),
        )
    )
    return percentiles_by_scope.selectExpr(
        "*",
        f"explode(map_from_arrays(array({literals(LOAD_PERCENTILES)}), at)) AS (percentile_rank, care_load)",
    ).selectExpr(
        "coalesce(state_key, 'national') AS scope",
        "percentile_rank",
        "tracts",
        "care_load",
    )


def summarise_suppression(census: DataFrame) -> DataFrame:
    """Count tracts with suppressed, unavailable, usable or otherwise missing values, per state and measure."""
    unpivoted = to_long(
        filter_total_rows(census, ["tract"]),
        ["entidad AS state_key"],
        ("measure", "cell"),
        {measure: (f"trim({measure})",) for measure in CENSUS_MEASURES},
    )
    return (
        unpivoted.groupBy("state_key", "measure")
        .agg(
            F.expr("count(*) AS tracts"),
            F.expr("count_if(cell = '*') AS withheld"),
            F.expr("count_if(cell = 'N/D') AS not_available"),
            F.count(to_number("cell")).alias("usable"),
        )
        .selectExpr("*", "tracts - withheld - not_available - usable AS other_missing")
    )
