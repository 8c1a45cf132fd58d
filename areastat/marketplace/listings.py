"""Published listings per user and census lookups for request zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areastat.functions.territory import is_well_formed
from areastat.workspace import materialize


def collect_listings_by_user(
    users: DataFrame, services: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each user with arrays of all their service ids and request ids, in ascending order.

    Each array is a single value built in one task, so only the ids (eight bytes each) are shuffled.
    """

    def collect_ids(df: DataFrame, owner_column: str, id_column: str) -> DataFrame:
        return df.groupBy(F.expr(f"{owner_column} AS user_id")).agg(
            F.expr(f"sort_array(collect_list({id_column})) AS {id_column}s")
        )

    return (
        users.join(collect_ids(services, "carer_id", "service_id"), "user_id", "left")
        .join(collect_ids(requests, "requester_id", "request_id"), "user_id", "left")
        .selectExpr(
            "user_id",
            "profile",
            *(
                f"coalesce({column}, array()) AS {column}"
                for column in ("service_ids", "request_ids")
            ),
        )
    )


def look_up_request_zones(
    requests: DataFrame, tracts: DataFrame, access: DataFrame
) -> DataFrame:
    """Validate each request's zone, exactly as entered, against the census. Flag unsupported tracts as priority."""
    zones = (
        tracts.selectExpr("tract_key", "name AS municipality_name")
        .join(
            access.select("tract_key", "care_load", "unsupported"), "tract_key", "left"
        )
        .transform(materialize)
    )
    flagged_requests = requests.withColumn(
        "well_formed", is_well_formed("request_zone", "tract")
    )
    return flagged_requests.join(
        zones, F.expr("well_formed AND request_zone = tract_key"), "left"
    ).selectExpr(
        "request_id",
        """CASE WHEN request_zone IS NULL THEN 'missing' WHEN NOT well_formed THEN 'malformed'
                WHEN tract_key IS NULL THEN 'unknown' ELSE 'found' END AS zone_status""",
        "municipality_name",
        "care_load",
        "coalesce(unsupported, false) AS priority_zone",
    )
