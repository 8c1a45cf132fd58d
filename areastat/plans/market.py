"""Marketplace source tables and the derived tables shared by several queries."""

from pyspark.sql import DataFrame

from areastat.marketplace import exports, links
from areastat.plans.base import Plan, derived


class Market(Plan):
    """The application's exports, with columns renamed and rows deduplicated."""

    @derived
    def users(self) -> DataFrame:
        return exports.users(self.source("app_users"))

    @derived
    def services(self) -> DataFrame:
        return exports.services(self.source("care_services"))

    @derived
    def zoned_services(self) -> DataFrame:
        return exports.with_service_zone(*self.together("services", "users"))

    @derived
    def requests(self) -> DataFrame:
        return exports.requests(self.source("care_requests"))

    @derived
    def decisions(self) -> DataFrame:
        return exports.decisions(self.source("match_decisions"))

    @derived
    def hours(self) -> DataFrame:
        return exports.hours(self.source("work_hours"))

    @derived
    def follow_ups(self) -> DataFrame:
        return exports.follow_ups(self.source("follow_ups"))

    @derived
    def links(self) -> DataFrame:
        return links.join_link_details(
            *self.together("decisions", "requests", "services")
        )

    @derived
    def ledger(self) -> DataFrame:
        return links.with_ledger(*self.together("links", "hours"))
