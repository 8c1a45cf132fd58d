"""The versioned hours table and the periodic job that confirms completed work."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastat.marketplace import exports
from areastat.sources.versioned import VersionedTable

_SCHEMA = "entry_id bigint, link_id bigint, work_date date, hours int, confirmed boolean, confirmed_on date"


def get_hours_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned hours table, keyed by ``entry_id``."""
    return VersionedTable(spark, path, _SCHEMA, key=("entry_id",))


def insert_new_entries(table: VersionedTable, hours: DataFrame) -> None:
    """Insert entries that are not yet in the table. Existing entries keep their confirmations."""
    new_entries = hours.join(table.read(), "entry_id", "left_anti")
    table.commit(new_entries.withColumn("confirmed_on", F.expr("date(NULL)")))


def confirm_completed_hours(
    table: VersionedTable, decisions: DataFrame, as_of: date
) -> None:
    """Confirm the entries of accepted links up to and including ``as_of``. Scheduled hours stay pending."""
    accepted_links = exports.links(decisions).where(
        f"link_state = '{exports.ACCEPTED}'"
    )
    as_of_sql = f"DATE '{as_of.isoformat()}'"
    due_entries = (
        table.read()
        .where(f"NOT confirmed AND work_date <= {as_of_sql}")
        .join(accepted_links, "link_id", "left_semi")
    )
    table.commit(
        due_entries.withColumns(
            {"confirmed": F.lit(True), "confirmed_on": F.expr(as_of_sql)}
        )
    )
