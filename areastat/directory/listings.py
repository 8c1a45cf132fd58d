"""Parse and classify business directory records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions.expressions import literal, literals, recode
from areastat.functions.text import trim_to_null, to_month, to_number

# Care activity codes have five digits for the facility type, followed by one for the sector.
FACILITY_TYPES = {
    "62441": "childcare",
    "62331": "elder_home",
    "62412": "day_centre",
    "62311": "nursing_home",
    "62321": "disability_home",
    "62399": "welfare_home",
    "62421": "community_kitchen",
}
SECTORS = {"1": "private", "2": "public"}

# Facility types that substitute for care at home, and the subset that serves older adults.
SUPPORT_TYPES = ("childcare", "elder_home", "day_centre")
ELDER_CARE_TYPES = ("elder_home", "day_centre")

TYPE_BY_CODE = {
    prefix + digit: facility_type
    for prefix, facility_type in FACILITY_TYPES.items()
    for digit in SECTORS
}
SUPPORT_CODES = tuple(
    code
    for code, facility_type in TYPE_BY_CODE.items()
    if facility_type in SUPPORT_TYPES
)

IS_CHILDCARE = "facility_type = 'childcare'"
IS_ELDER_CARE = f"facility_type IN ({literals(ELDER_CARE_TYPES)})"


def editions(establishments: DataFrame) -> list[str]:
    """Return the directory editions, oldest first. There is at most one per calendar month."""
    return sorted(
        row.edicion for row in establishments.select("edicion").distinct().collect()
    )


def listings(establishments: DataFrame) -> DataFrame:
    """Parse each directory row into a typed listing, keeping duplicates. Supports batch and streaming input.

    ``tract_key`` is null if any component is missing. ``lat`` and ``lon`` are both null unless
    both are valid coordinates.
    """
    parsed = establishments.withColumns(
        {
            **{
                column: trim_to_null(column)
                for column in (
                    "nom_estab",
                    "codigo_act",
                    "per_ocu",
                    "cve_mun",
                    "cve_loc",
                    "ageb",
                )
            },
            "latitud": to_number("latitud"),
            "longitud": to_number("longitud"),
            "fecha_alta": to_month("fecha_alta"),
        }
    )
    municipality_key = "cve_ent || lpad(cve_mun, 3, '0')"
    has_valid_coordinates = "abs(latitud) <= 90 AND abs(longitud) <= 180"
    return parsed.selectExpr(
        "id",
        "edicion AS edition",
        "nom_estab AS name",
        "codigo_act AS activity_code",
        "per_ocu AS staff_band",
        "cve_ent AS state_key",
        "cve_mun AS municipality_code",
        f"{municipality_key} AS municipality_key",
        f"{municipality_key} || cve_loc || ageb AS tract_key",
        f"IF({has_valid_coordinates}, latitud, NULL) AS lat",
        f"IF({has_valid_coordinates}, longitud, NULL) AS lon",
        "fecha_alta AS listed_on",
    )


def filter_by_edition(df: DataFrame, edition: str | None) -> DataFrame:
    """Filter listings to one edition. Comparing against a literal allows predicate pushdown."""
    return df.where(f"edition = {literal(edition)}")


def filter_care_listings(df: DataFrame) -> DataFrame:
    """Keep listings with a care activity code, adding ``facility_type``, ``sector`` and ``is_support``."""
    return df.where(f"activity_code IN ({literals(TYPE_BY_CODE)})").withColumns(
        {
            "facility_type": recode("left(activity_code, 5)", FACILITY_TYPES),
            "sector": recode("right(activity_code, 1)", SECTORS),
            "is_support": F.expr(f"activity_code IN ({literals(SUPPORT_CODES)})"),
        }
    )
