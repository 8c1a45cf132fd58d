"""Match scoring and hourly rate expressions, evaluated on joined request-service rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from areastat.functions.expressions import literal
from areastat.functions.territory import KEY_LENGTHS

# Points for the care type, and for a full, partial or unknown match on zone or price.
TYPE_POINTS = 20
FULL = 40
PARTIAL = 25
UNKNOWN = 10
FIT_LABELS = {FULL: "full", PARTIAL: "partial", UNKNOWN: "unknown"}

_SAME_MUNICIPALITY = "left(request_zone, {0}) = left(service_zone, {0})".format(
    KEY_LENGTHS["municipality"]
)

# Each scoring expression is null when it disqualifies the pair.
ZONE_POINTS = f"""CASE WHEN request_zone IS NULL OR service_zone IS NULL THEN {UNKNOWN}
                       WHEN request_zone = service_zone THEN {FULL}
                       WHEN {_SAME_MUNICIPALITY} THEN {PARTIAL} END"""
PRICES_OVERLAP = "(tariff_min <= budget_max AND budget_min <= tariff_max)"
PRICE_POINTS = (
    f"IF({PRICES_OVERLAP}, IF(tariff_max <= budget_max, {FULL}, {PARTIAL}), NULL)"
)
SCORE = f"({TYPE_POINTS} + {ZONE_POINTS} + {PRICE_POINTS})"

# The midpoint of the overlapping price range, rounded down, or the carer's minimum rate if there is no overlap.
AGREED_RATE = f"""IF({PRICES_OVERLAP},
                     int((bigint(greatest(tariff_min, budget_min)) + least(tariff_max, budget_max)) div 2),
                     tariff_min)"""

# Slots are separated by punctuation or by 'y' (Spanish for 'and').
_SLOT_SEPARATOR = literal(r"(?U)[,;/]|\s+y\s+")
_STRIPPED_PIECE = literal(r"(?U)[^,\s]([^,]*[^,\s])?")


def parse_time_slots(schedule_col: str) -> Column:
    """The distinct slots of a free-text schedule in the singular: 'Mañanas, tardes' gives [mañana, tarde].

    Weekends ('fines de semana') are left as they are.
    """
    comma_separated = (
        f"regexp_replace(lower(coalesce({schedule_col}, '')), {_SLOT_SEPARATOR}, ',')"
    )
    tokens = f"regexp_extract_all({comma_separated}, {_STRIPPED_PIECE}, 0)"
    is_plural = "endswith(slot, 's') AND NOT startswith(slot, 'fines')"
    singular_slots = f"transform({tokens}, slot -> IF({is_plural}, left(slot, length(slot) - 1), slot))"
    return F.expr(f"sort_array(array_distinct(array_remove({singular_slots}, '')))")
