"""Derive indicators from the statistical sources. Defines every table shared by multiple queries or jobs."""

from pyspark.sql import DataFrame

from areastat.access import pressure, tracts
from areastat.appraisal import zones
from areastat.census import areas
from areastat.directory import centroids, facilities, listings
from areastat.model import covariates, hours, small_area, validation
from areastat.operators.radius import SiteGrid
from areastat.operators.regression import TriangularFactors, LinearFit
from areastat.plans.base import Plan, derived
from areastat.publishing.layers import build_facility_points
from areastat.reports import municipalities
from areastat.supply import forecasts, history
from areastat.surveys import carers, microdata, time_use
from areastat.workspace import materialize


class Study(Plan):
    """The tables derived from the directory, the census and the two surveys.

    Expensive tables that are read more than once are checkpointed. The others stay lazy, so
    predicate pushdown and column pruning still apply to each downstream query.
    """

    # Directory

    @derived
    def editions(self) -> list[str]:
        return listings.editions(self.source("establishments"))

    @derived
    def listings(self) -> DataFrame:
        return listings.listings(self.source("establishments"))

    @derived
    def latest_listings(self) -> DataFrame:
        listings_df, editions = self.together("listings", "editions")
        return listings.filter_by_edition(listings_df, max(editions, default=None))

    @derived
    def facilities(self) -> DataFrame:
        return facilities.deduplicate_facilities(self.latest_listings)

    @derived
    def stored_places(self) -> DataFrame:
        """Materialize the latest listings' activity codes and locations, so centroids and facilities share one scan."""
        columns = (
            "id",
            "activity_code",
            "state_key",
            "municipality_key",
            "tract_key",
            "lat",
            "lon",
        )
        return materialize(self.latest_listings.select(*columns))

    @derived
    def stored_facilities(self) -> DataFrame:
        """Materialize the facility columns needed by the access tables and reports."""
        columns = (
            "state_key",
            "municipality_key",
            "facility_type",
            "sector",
            "is_support",
            "lat",
            "lon",
        )
        return materialize(
            facilities.deduplicate_facilities(self.stored_places).select(*columns)
        )

    @derived
    def care_facilities(self) -> DataFrame:
        return facilities.flag_known_tracts(*self.together("facilities", "tracts"))

    @derived
    def facility_map_layer(self) -> DataFrame:
        return build_facility_points(self.care_facilities)

    @derived
    def centres(self) -> DataFrame:
        return centroids.compute_median_centroids(self.stored_places)

    # Census

    def census_rows(self, geo_level: str) -> DataFrame:
        """Return the census total rows at ``geo_level``, with measures still as strings."""
        return areas.at_level(
            areas.filter_total_rows(self.source("census"), [geo_level]), geo_level
        )

    def populations(self, geo_level: str) -> DataFrame:
        """Return population and household counts for each area at ``geo_level``."""
        return areas.at_level(
            areas.populations(
                areas.filter_total_rows(self.source("census"), [geo_level])
            ),
            geo_level,
        )

    def care_load(self, geo_level: str) -> DataFrame:
        """Return the care load for each area at ``geo_level``."""
        return areas.at_level(
            areas.care_load(
                areas.filter_total_rows(self.source("census"), [geo_level])
            ),
            geo_level,
        )

    @derived
    def tracts(self) -> DataFrame:
        return self.populations("tract")

    @derived
    def tract_loads(self) -> DataFrame:
        return self.care_load("tract")

    @derived
    def census_areas(self) -> DataFrame:
        return areas.populations(areas.filter_total_rows(self.source("census")))

    @derived
    def area_care_load(self) -> DataFrame:
        return areas.care_load(areas.filter_total_rows(self.source("census")))

    # Access and reports

    @derived
    def municipality_supply_demand(self) -> DataFrame:
        return pressure.compute_supply_demand_ratios(
            self.populations("municipality"), self.facilities
        )

    @derived
    def support_grid(self) -> SiteGrid:
        return tracts.support_grid(self.stored_facilities)

    @derived
    def tract_care_deserts(self) -> DataFrame:
        return materialize(
            tracts.flag_care_deserts(
                *self.together("tracts", "centres", "support_grid")
            )
        )

    @derived
    def tract_support_access(self) -> DataFrame:
        return materialize(
            tracts.compute_support_access(
                *self.together("tract_loads", "centres", "support_grid")
            )
        )

    @derived
    def municipality_figures(self) -> DataFrame:
        supply_demand = pressure.compute_supply_demand_ratios(
            self.populations("municipality"), self.stored_facilities
        )
        return materialize(
            municipalities.compute_base_indicators(
                supply_demand, self.care_load("municipality")
            )
        )

    @derived
    def municipality_summary(self) -> DataFrame:
        return municipalities.build_summary(
            *self.together("municipality_figures", "tract_support_access")
        )

    @derived
    def state_context(self) -> DataFrame:
        return municipalities.state_context(
            self.municipality_summary, self.care_load("state"), self.stored_facilities
        )

    # Time use and carers

    @derived
    def respondents(self) -> DataFrame:
        return microdata.respondents(self.source("time_use"))

    @derived
    def carers(self) -> DataFrame:
        return microdata.carers(self.source("carer_survey"))

    @derived
    def households(self) -> DataFrame:
        return microdata.households(self.source("household_members"))

    @derived
    def time_use_activity_table(self) -> DataFrame:
        return time_use.activity_table(self.respondents)

    @derived
    def time_use_gender_gap(self) -> DataFrame:
        return time_use.gender_gap(self.respondents)

    @derived
    def double_workday(self) -> DataFrame:
        return time_use.double_workday(self.respondents)

    @derived
    def women_care_by_group(self) -> DataFrame:
        return time_use.women_by_group(self.respondents)

    @derived
    def carer_survey_themes(self) -> DataFrame:
        return carers.compute_theme_percentages(self.carers)

    # Supply

    @derived
    def supply_history(self) -> DataFrame:
        return history.build_supply_grid(*self.together("listings", "editions"))

    @derived
    def supply_series(self) -> DataFrame:
        return forecasts.aggregate_series_to_arrays(
            history.resample_to_semesters(self.supply_history)
        )

    @derived
    def supply_forecast_table(self) -> DataFrame:
        return forecasts.build_forecast_table(self.supply_series)

    # Care hours model

    @derived
    def women(self) -> DataFrame:
        return covariates.build_women_features(
            microdata.parse_respondents(self.source("time_use")), self.households
        )

    @derived
    def condensed_states(self) -> TriangularFactors:
        return hours.condensed_states(self.women)

    @derived
    def hours_fit(self) -> LinearFit | None:
        return self.condensed_states.fit()

    @derived
    def care_hours_regression(self) -> DataFrame:
        return hours.build_coefficient_table(self.spark, self.hours_fit)

    @derived
    def state_averages(self) -> DataFrame:
        return materialize(
            covariates.state_averages(self.women, self.respondents, self.households)
        )

    @derived
    def household_scores(self) -> DataFrame:
        return hours.cross_validate(self.women)

    @derived
    def linear_by_state(self) -> DataFrame:
        return hours.predict_linear_leave_state_out(
            *self.together("condensed_states", "state_averages")
        )

    @derived
    def forest_by_state(self) -> DataFrame:
        return hours.predict_forest_leave_state_out(self.women, self.state_averages)

    @derived
    def model_validation_table(self) -> DataFrame:
        return validation.build_validation_table(
            *self.together(
                "supply_series",
                "household_scores",
                "linear_by_state",
                "forest_by_state",
            )
        )

    @derived
    def tract_covariates(self) -> DataFrame:
        return covariates.tract_covariates(
            self.census_rows("tract"), self.tract_support_access
        )

    @derived
    def state_calibration(self) -> DataFrame:
        return small_area.calibration(
            self.census_rows("state"), self.women, self.hours_fit
        )

    @derived
    def tract_care_hours(self) -> DataFrame:
        return small_area.estimate_tract_hours(
            *self.together(
                "tract_support_access",
                "tract_covariates",
                "state_calibration",
                "hours_fit",
            )
        )

    # Programme

    @derived
    def zones(self) -> DataFrame:
        return materialize(
            zones.households_in_need(
                *self.together("tract_support_access", "households")
            )
        )

    @derived
    def zone_programme_appraisal(self) -> DataFrame:
        return zones.appraise_programme(self.zones)
