"""Data quality checks for the application's state, ownership and uniqueness rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from areastat.functions.expressions import literals
from areastat.marketplace import exports
from areastat.marketplace.exports import ACCEPTED, IS_RATING, REJECTED
from areastat.operators.quality import (
    DUPLICATE_KEY,
    find_violations,
    find_duplicates,
    count_violations,
)
from areastat.operators.reshape import union_all, to_long
from areastat.workspace import materialize

_BOTH_PARTIES_EXIST = "requester_id IS NOT NULL AND carer_id IS NOT NULL"

# Violation predicates for the rules that can be checked from a record and the rows it references.
DECISION_VIOLATIONS = {
    "missing_reference": f"NOT ({_BOTH_PARTIES_EXIST})",
    "type_mismatch": "wanted_type != offered_type",
    "bad_answer_time": f"link_state IN ('{ACCEPTED}', '{REJECTED}') AND (answered_at >= decided_at) IS NOT TRUE",
}
ENTRY_VIOLATIONS = {
    "missing_reference": "link_state IS NULL",
    "not_accepted": f"link_state != '{ACCEPTED}'",
}
FOLLOW_UP_VIOLATIONS = {
    **ENTRY_VIOLATIONS,
    "outsider": f"{_BOTH_PARTIES_EXIST} AND author_id != requester_id AND author_id != carer_id",
    "bad_score": f"{IS_RATING} AND (score BETWEEN 1 AND 5) IS NOT TRUE",
}

# Row-level constraints of each table in the application's database, using the source column names.
CARE_TYPES = (
    "acompanamiento",
    "apoyo_hogar",
    "comidas",
    "traslados",
    "cuidado_nocturno",
)
CONSTRAINTS = {
    "app_users": {
        "known_profile": "perfil IN ('necesita_cuidado', 'puede_cuidar', 'organizacion')"
    },
    "care_services": {
        "known_care_type": f"tipo_cuidado IN ({literals(CARE_TYPES)})",
        "ordered_prices": "tarifa_min BETWEEN 0 AND tarifa_max",
    },
    "care_requests": {
        "known_care_type": f"tipo_cuidado IN ({literals(CARE_TYPES)})",
        "ordered_prices": "presupuesto_min BETWEEN 0 AND presupuesto_max",
        "known_state": "estado IN ('abierta', 'cerrada', 'cancelada')",
    },
    "match_decisions": {
        "known_decision": "decision IN ('me_interesa', 'pasar')",
        "known_state": "estado IS NULL OR estado IN ('pendiente', 'aceptada', 'rechazada')",
        "link_follows_interest": "(decision = 'me_interesa') = (estado IS NOT NULL)",
    },
    "work_hours": {"hours_fit_a_day": "horas BETWEEN 1 AND 24"},
    "follow_ups": {
        "known_kind": "tipo IN ('todo_bien', 'problema', 'evaluacion')",
        "short_note": "nota IS NULL OR length(nota) <= 500",
    },
}


def build_constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the checked and failing rows per exported table and constraint, including id uniqueness."""

    def build_table_report(name: str, table: DataFrame) -> DataFrame:
        counts = count_violations(table, ["id"], CONSTRAINTS[name]).withColumnRenamed(
            DUPLICATE_KEY, "unique_id"
        )
        metrics = {
            rule: ("rows", rule, f"{rule} = 0")
            for rule in ("unique_id", *CONSTRAINTS[name])
        }
        return to_long(
            counts,
            [f"'{name}' AS table_name"],
            ("rule", "checked", "violations", "ok"),
            metrics,
        )

    return union_all(build_table_report(name, table) for name, table in tables.items())


def find_rule_violations(
    decisions: DataFrame,
    requests: DataFrame,
    services: DataFrame,
    hours: DataFrame,
    follow_ups: DataFrame,
) -> DataFrame:
    """Return one row per table, record and violated rule."""
    enriched_decisions = materialize(
        decisions.join(
            requests.select("request_id", "requester_id", "wanted_type"),
            "request_id",
            "left",
        ).join(
            services.select("service_id", "carer_id", "offered_type"),
            "service_id",
            "left",
        )
    )
    links = exports.links(enriched_decisions)
    duplicate_decisions = find_duplicates(
        decisions, ["request_id", "service_id"], "decision_id"
    )
    duplicate_ratings = find_duplicates(
        follow_ups.where(IS_RATING), ["link_id", "author_id"], "follow_up_id"
    )
    return union_all(
        [
            _table_violations(
                enriched_decisions,
                "match_decisions",
                "decision_id",
                DECISION_VIOLATIONS,
            ),
            _table_violations(
                duplicate_decisions,
                "match_decisions",
                "decision_id",
                {"decided_twice": "true"},
            ),
            _table_violations(
                hours.join(links, "link_id", "left"),
                "work_hours",
                "entry_id",
                ENTRY_VIOLATIONS,
            ),
            _table_violations(
                follow_ups.join(links, "link_id", "left"),
                "follow_ups",
                "follow_up_id",
                FOLLOW_UP_VIOLATIONS,
            ),
            _table_violations(
                duplicate_ratings, "follow_ups", "follow_up_id", {"rated_twice": "true"}
            ),
        ]
    )


def _table_violations(
    records: DataFrame, table_name: str, id_column: str, predicates: Mapping[str, str]
) -> DataFrame:
    return find_violations(
        records,
        [f"'{table_name}' AS table_name", f"{id_column} AS record_id"],
        predicates,
    )
