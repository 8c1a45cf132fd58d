"""Map the application's exported tables to the column names used in this package.

The exports are not a consistent snapshot, so any foreign key may reference a missing row.
"""

from pyspark.sql import DataFrame

# State and kind values as stored by the application.
OPEN = "abierta"
ACCEPTED = "aceptada"
REJECTED = "rechazada"
ALL_WELL = "todo_bien"
PROBLEM = "problema"
RATING = "evaluacion"

IS_CHECK_IN = f"kind IN ('{ALL_WELL}', '{PROBLEM}')"
IS_RATING = f"kind = '{RATING}'"


def users(app_users: DataFrame) -> DataFrame:
    """Return users. Zones are kept exactly as entered, except that empty strings become null."""
    return app_users.selectExpr(
        "id AS user_id",
        "email",
        "nombre AS name",
        "perfil AS profile",
        "nullif(ageb, '') AS zone",
    )


def services(care_services: DataFrame) -> DataFrame:
    """Return care services with their hourly tariff range."""
    return care_services.selectExpr(
        "id AS service_id",
        "cuidadora_id AS carer_id",
        "tipo_cuidado AS offered_type",
        "tarifa_min AS tariff_min",
        "tarifa_max AS tariff_max",
        "disponibilidad AS availability",
        "creado_en AS offered_at",
    )


def with_service_zone(services_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Add ``service_zone``, the zone of a service's owner; null if the owner has none or is missing."""
    return services_df.join(
        users_df.selectExpr("user_id AS carer_id", "zone AS service_zone"),
        "carer_id",
        "left",
    )


def requests(care_requests: DataFrame) -> DataFrame:
    """Return care requests with their hourly budget range. Also supports streaming input."""
    return care_requests.selectExpr(
        "id AS request_id",
        "solicitante_id AS requester_id",
        "tipo_cuidado AS wanted_type",
        "horario AS schedule",
        "nullif(ageb, '') AS request_zone",
        "presupuesto_min AS budget_min",
        "presupuesto_max AS budget_max",
        "estado AS request_state",
        "creado_en AS requested_at",
    )


def decisions(match_decisions: DataFrame) -> DataFrame:
    """Return requesters' decisions on services. A decision with a ``link_state`` created the link with the same id."""
    return match_decisions.selectExpr(
        "id AS decision_id",
        "solicitud_id AS request_id",
        "servicio_id AS service_id",
        "estado AS link_state",
        "creado_en AS decided_at",
        "respondida_en AS answered_at",
    )


def links(decisions_df: DataFrame) -> DataFrame:
    """Return the decisions that created a link, regardless of its current state."""
    return decisions_df.where("link_state IS NOT NULL").withColumnRenamed(
        "decision_id", "link_id"
    )


def hours(work_hours: DataFrame) -> DataFrame:
    """Return logged hours deduplicated by id. Streaming state never expires, as duplicates can arrive at any time."""
    return work_hours.selectExpr(
        "id AS entry_id",
        "vinculacion_id AS link_id",
        "fecha AS work_date",
        "horas AS hours",
        "confirmada_contratante AS confirmed",
        "creado_en AS logged_at",
    ).dropDuplicates(["entry_id"])


def follow_ups(raw_follow_ups: DataFrame) -> DataFrame:
    """Return deduplicated check-ins and ratings without their notes. Supports streaming input like ``hours``."""
    return raw_follow_ups.selectExpr(
        "id AS follow_up_id",
        "vinculacion_id AS link_id",
        "usuario_id AS author_id",
        "tipo AS kind",
        "puntuacion AS score",
        "creado_en AS written_at",
    ).distinct()
