"""Geographic keys: state (2 characters), municipality (state + 3) and tract (municipality + 4 + 4).

Keys are strings because they have leading zeros and a tract key may end in a letter.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from areastat.functions.expressions import literal

NATIONAL = "national"
KEY_LENGTHS = {"state": 2, "municipality": 5, "tract": 13}
GEO_LEVELS = (NATIONAL, *KEY_LENGTHS)
KEY_PATTERNS = {
    "state": "[0-9]{2}",
    "municipality": "[0-9]{5}",
    "tract": "[0-9]{12}[0-9A-Z]",
}


def extract_state_key(key: str) -> Column:
    """Extract the state prefix from a municipality or tract key."""
    return F.expr(f"left({key}, {KEY_LENGTHS['state']})")


def extract_municipality_key(key: str) -> Column:
    """Extract the municipality prefix from a tract key."""
    return F.expr(f"left({key}, {KEY_LENGTHS['municipality']})")


def is_well_formed(key: str, geo_level: str) -> Column:
    """Check whether a key matches the format for its geographic level. Null keys return false."""
    pattern = rf"\A{KEY_PATTERNS[geo_level]}\z"
    return F.expr(f"coalesce({key} RLIKE {literal(pattern)}, false)")


def infer_geo_level(key: str) -> Column:
    """Infer the geographic level from a key's length or the 'national' scope, returning null if unrecognised."""
    when_clauses = " ".join(
        f"WHEN length({key}) = {length} THEN '{level}'"
        for level, length in KEY_LENGTHS.items()
    )
    return F.expr(
        f"CASE WHEN {key} = '{NATIONAL}' THEN '{NATIONAL}' {when_clauses} END"
    )


def explode_scopes() -> Column:
    """Explode each row into two: one for its ``state_key`` and one for 'national'."""
    return F.expr(f"explode(array(state_key, '{NATIONAL}'))")


def explode_areas() -> Column:
    """Explode each row into two: one for its ``state_key`` and one for its ``municipality_key``."""
    return F.expr("explode(array(state_key, municipality_key))")
