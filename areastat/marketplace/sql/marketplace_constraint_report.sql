WITH care_types AS (
    FROM unnest(['acompanamiento', 'apoyo_hogar', 'comidas', 'traslados', 'cuidado_nocturno'])
), passing AS (
    SELECT 'app_users' AS table_name, count(*) AS checked, count(DISTINCT id) AS unique_id,
           count(*) FILTER (perfil IN ('necesita_cuidado', 'puede_cuidar', 'organizacion')) AS known_profile
    FROM app_users
    UNION ALL BY NAME
    SELECT 'care_services' AS table_name, count(*) AS checked, count(DISTINCT id) AS unique_id,
           count(*) FILTER (tipo_cuidado IN (FROM care_types)) AS known_care_type,
           count(*) FILTER (0 <= tarifa_min AND tarifa_min <= tarifa_max) AS ordered_prices
    FROM care_services
    UNION ALL BY NAME
    SELECT 'care_requests' AS table_name, count(*) AS checked, count(DISTINCT id) AS unique_id,
           count(*) FILTER (tipo_cuidado IN (FROM care_types)) AS known_care_type,
           count(*) FILTER (0 <= presupuesto_min AND presupuesto_min <= presupuesto_max) AS ordered_prices,
           count(*) FILTER (estado IN ('abierta', 'cerrada', 'cancelada')) AS known_state
    FROM care_requests
    UNION ALL BY NAME
    SELECT 'match_decisions' AS table_name, count(*) AS checked, count(DISTINCT id) AS unique_id,
           count(*) FILTER (decision IN ('me_interesa', 'pasar')) AS known_decision,
           count(*) FILTER (coalesce(estado, 'pendiente') IN ('pendiente', 'aceptada', 'rechazada')) AS known_state,
           count(*) FILTER ((decision = 'me_interesa') != (estado IS NULL)) AS link_follows_interest
    FROM match_decisions
    UNION ALL BY NAME
    SELECT 'work_hours' AS table_name, count(*) AS checked, count(DISTINCT id) AS unique_id,
           count(*) FILTER (horas BETWEEN 1 AND 24) AS hours_fit_a_day
    FROM work_hours
    UNION ALL BY NAME
    SELECT 'follow_ups' AS table_name, count(*) AS checked, count(DISTINCT id) AS unique_id,
           count(*) FILTER (tipo IN ('todo_bien', 'problema', 'evaluacion')) AS known_kind,
           count(*) FILTER (length(coalesce(nota, '')) <= 500) AS short_note
    FROM follow_ups
)
SELECT table_name, rule, checked, checked - passed AS violations, checked = passed AS ok
FROM passing UNPIVOT (passed FOR rule IN (COLUMNS(* EXCLUDE (table_name, checked))))
