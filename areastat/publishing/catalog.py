"""Table catalog: schemas, keys, and the geographic level and source attached to every published row."""

from dataclasses import dataclass

_CENSUS_DIRECTORY_SOURCE = "census+establishments"
_HOURS_MODEL_SOURCE = "time_use+household_members"


@dataclass(frozen=True)
class TableSpec:
    """The data contract for a table.

    ``level`` is either a fixed geographic level or the column from which each row's level is derived.
    ``never_mixed`` names a column whose values are separate breakdowns of the same population.
    ``listed_by`` names a sort column to use in place of the last key column.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    level: str
    source: str | None
    required: tuple[str, ...] = ()
    never_mixed: str | None = None
    listed_by: str | None = None

    @property
    def published_columns(self) -> str:
        """The DDL schema, with ``geo_level`` and ``source`` appended if not already present."""
        context_columns = [
            column
            for column in ("geo_level string", "source string")
            if column not in self.columns
        ]
        return ", ".join([self.columns, *context_columns])


CARE_FACILITIES = TableSpec(
    "care_facilities",
    """id string, name string, facility_type string, sector string, staff_band string, state_key string,
    municipality_key string, tract_key string, tract_known boolean, is_support boolean, lat double, lon double,
    listed_on date""",
    key=("id",),
    level="tract",
    source="establishments",
    required=("facility_type", "sector", "municipality_key"),
)
CENSUS_AREAS = TableSpec(
    "census_areas",
    """area_key string, geo_level string, name string, population bigint, children_0_5 bigint, elders_60 bigint,
    elders_65 bigint, disabled bigint, self_care_disabled bigint, out_of_school_3_5 bigint, uninsured bigint,
    households bigint, female_headed bigint""",
    key=("area_key",),
    level="geo_level",
    source="census",
)
AREA_CARE_LOAD = TableSpec(
    "area_care_load",
    """area_key string, geo_level string, name string, women_15_59 bigint, dependants bigint, care_load double,
    pct_female_headed double, pct_women_inactive double""",
    key=("area_key",),
    level="geo_level",
    source="census",
)
MUNICIPALITY_SUPPLY_DEMAND = TableSpec(
    "municipality_supply_demand",
    """municipality_key string, name string, population bigint, children_0_5 bigint, elders_60 bigint,
    childcare bigint, elder_care bigint, children_per_childcare double, elders_per_facility double,
    pct_60_plus double, pct_public_childcare double""",
    key=("municipality_key",),
    level="municipality",
    source=_CENSUS_DIRECTORY_SOURCE,
)
MUNICIPALITY_SUMMARY = TableSpec(
    "municipality_summary",
    """municipality_key string, state_key string, name string, population bigint, women_15_59 bigint,
    pct_60_plus decimal(5,1), care_load decimal(5,1), load_rank int, pct_female_headed decimal(5,1),
    pct_women_inactive decimal(5,1), tracts bigint, high_load_tracts bigint, unsupported_tracts bigint,
    unsupported_women bigint, pct_unsupported decimal(5,1), childcare bigint, elder_care bigint,
    children_per_childcare decimal(10,1), elders_per_facility decimal(10,1), pct_public_childcare decimal(5,1)""",
    key=("municipality_key",),
    level="municipality",
    source=_CENSUS_DIRECTORY_SOURCE,
)
TRACT_CARE_DESERTS = TableSpec(
    "tract_care_deserts",
    """tract_key string, state_key string, municipality_key string, children_0_5 bigint, elders_60 bigint,
    lat double, lon double, childcare_1km bigint, elder_care_1km bigint, child_desert boolean, elder_desert boolean""",
    key=("tract_key",),
    level="tract",
    source=_CENSUS_DIRECTORY_SOURCE,
)
TRACT_SUPPORT_ACCESS = TableSpec(
    "tract_support_access",
    """tract_key string, state_key string, municipality_key string, women_15_59 bigint, dependants bigint,
    care_load double, pct_female_headed double, pct_women_inactive double, lat double, lon double,
    childcare_1km bigint, support_1km bigint, high_load boolean, no_childcare boolean, unsupported boolean""",
    key=("tract_key",),
    level="tract",
    source=_CENSUS_DIRECTORY_SOURCE,
    required=("high_load", "no_childcare", "unsupported"),
)
TRACT_LAYER = TableSpec(
    "tract_layer",
    """tract_key string, municipality_key string, women_15_59 int, childcare_1km int, support_1km int,
    care_load decimal(5,1), pct_female_headed decimal(5,1), pct_women_inactive decimal(5,1), high_load boolean,
    no_childcare boolean, unsupported boolean, lat double, lon double, location_approximate boolean""",
    key=("tract_key",),
    level="tract",
    source=_CENSUS_DIRECTORY_SOURCE,
)
TRACT_DOWNLOAD = TableSpec(
    "tract_download",
    "tract_key string, state_key string, name string, women_15_59 bigint, care_load decimal(5,1)",
    key=("tract_key",),
    level="tract",
    source="census",
)
FACILITY_MAP_LAYER = TableSpec(
    "facility_map_layer",
    """id string, name string, facility_type string, sector string, staff_band string, municipality_key string,
    tract_key string, is_support boolean, lat double, lon double""",
    key=("id",),
    level="tract",
    source="establishments",
    required=("lat", "lon"),
)
TIME_USE_ACTIVITY_TABLE = TableSpec(
    "time_use_activity_table",
    """scope string, sex string, activity string, participants bigint, low_precision boolean, pct_doing double,
    hours double, hours_per_person double""",
    key=("scope", "sex", "activity"),
    level="scope",
    source="time_use",
)
TIME_USE_GENDER_GAP = TableSpec(
    "time_use_gender_gap",
    """state_key string, activity string, women_participants bigint, pct_women double, hours_women double,
    hours_men double, hours_ratio decimal(4,2), burden_ratio double""",
    key=("state_key", "activity"),
    level="state",
    source="time_use",
)
DOUBLE_WORKDAY = TableSpec(
    "double_workday",
    """state_key string, sex string, respondents bigint, market_hours double, housework_hours double,
    care_hours double, unpaid_hours double, total_hours double, unpaid_gap double""",
    key=("state_key", "sex"),
    level="state",
    source="time_use",
)
WOMEN_CARE_BY_GROUP = TableSpec(
    "women_care_by_group",
    """state_key string, breakdown string, group_label string, respondents bigint, reliable boolean, hours double,
    pct_caring double""",
    key=("state_key", "breakdown", "group_label"),
    level="state",
    source="time_use",
    never_mixed="breakdown",
)
CARER_SURVEY_THEMES = TableSpec(
    "carer_survey_themes",
    """theme string, category string, pct double, base_weight double, multiple_response boolean, list_order int,
    geo_level string""",
    key=("theme", "category"),
    level="geo_level",
    source="carer_survey",
    listed_by="list_order",
)
HEADLINE_FIGURES = TableSpec(
    "headline_figures",
    """scope string, figure string, value_num decimal(12,1), value_text string, unit string, geo_level string,
    source string""",
    key=("scope", "figure"),
    level="geo_level",
    source=None,
    required=("unit",),
)
SUPPLY_HISTORY = TableSpec(
    "supply_history",
    "area_key string, edition string, semester string, facility_type string, sector string, facilities bigint",
    key=("area_key", "edition", "facility_type", "sector"),
    level="area_key",
    source="establishments",
    required=("facilities",),
)
SUPPLY_FORECAST_TABLE = TableSpec(
    "supply_forecast_table",
    """area_key string, series string, method string, horizon int, semester string, forecast double, low_80 double,
    high_80 double, low_95 double, high_95 double, chosen boolean""",
    key=("area_key", "series", "method", "horizon"),
    level="area_key",
    source="establishments",
)
MODEL_VALIDATION_TABLE = TableSpec(
    "model_validation_table",
    "task string, evaluation string, model string, metric string, value double, chosen boolean, place int",
    key=("task", "evaluation", "model", "metric"),
    level="IF(startswith(task, 'supply_'), substring_index(task, '_', -1), 'national')",
    source=f"establishments+{_HOURS_MODEL_SOURCE}",
)
CARE_HOURS_REGRESSION = TableSpec(
    "care_hours_regression",
    "variable string, coefficient double, effect_order int",
    key=("variable",),
    level="national",
    source=_HOURS_MODEL_SOURCE,
)
TRACT_CARE_HOURS = TableSpec(
    "tract_care_hours",
    """tract_key string, state_key string, municipality_key string, women_15_59 bigint, hours_per_woman double,
    total_hours bigint, high_load boolean, unsupported boolean, imputed boolean""",
    key=("tract_key",),
    level="tract",
    source=f"{_CENSUS_DIRECTORY_SOURCE}+{_HOURS_MODEL_SOURCE}",
)
ZONE_PROGRAMME_APPRAISAL = TableSpec(
    "zone_programme_appraisal",
    "municipality_key string, scenario string, indicator string, value double",
    key=("municipality_key", "scenario", "indicator"),
    level="municipality",
    source=f"{_CENSUS_DIRECTORY_SOURCE}+household_members",
)

BY_NAME = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
