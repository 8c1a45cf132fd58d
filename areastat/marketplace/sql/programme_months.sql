-- uses: census_areas
WITH placed AS (
    SELECT id, solicitante_id, date_trunc('month', make_timestamp(epoch_us(creado_en)))::DATE AS created,
           coalesce(area_key, 'unknown') AS municipality_key
    FROM care_requests LEFT JOIN census_areas ON geo_level = 'municipality' AND area_key = left(ageb, 5)
), links AS (
    SELECT d.id AS link, solicitud_id, solicitante_id, cuidadora_id, municipality_key
    FROM match_decisions d JOIN placed r ON r.id = solicitud_id JOIN care_services s ON s.id = servicio_id
    WHERE estado = 'aceptada'
), worked AS (
    SELECT links.*, horas, date_trunc('month', fecha)::DATE AS worked_in
    FROM (SELECT DISTINCT * FROM work_hours) JOIN links ON link = vinculacion_id
), problems AS (
    SELECT municipality_key, date_trunc('month', make_timestamp(epoch_us(creado_en)))::DATE AS created
    FROM (SELECT DISTINCT * FROM follow_ups WHERE tipo = 'problema') JOIN links ON link = vinculacion_id
), calendar AS (
    SELECT DISTINCT municipality_key AS place, unnest(range(DATE '2020-01-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM placed
)
SELECT * FROM (
    SELECT place AS municipality_key, month_start,
           (SELECT count(*) FROM placed WHERE municipality_key = place AND created = month_start) AS requests,
           (SELECT avg((id IN (SELECT solicitud_id FROM links))::INT) FROM placed WHERE municipality_key = place AND created = month_start) AS link_rate,
           (SELECT coalesce(sum(horas), 0)::BIGINT FROM worked WHERE municipality_key = place AND worked_in = month_start) AS care_hours,
           (SELECT count(DISTINCT solicitante_id) FROM worked WHERE municipality_key = place AND worked_in = month_start) AS active_families,
           (SELECT count(DISTINCT cuidadora_id) FROM worked WHERE municipality_key = place AND worked_in = month_start) AS active_carers,
           (SELECT count(DISTINCT cuidadora_id) FROM worked
            WHERE municipality_key = place AND worked_in IN (month_start, month_start - INTERVAL 1 MONTH))
           - (SELECT count(DISTINCT cuidadora_id) FROM worked WHERE municipality_key = place AND worked_in = month_start) AS carers_lost,
           (SELECT count(*) FROM problems WHERE municipality_key = place AND created = month_start) AS incidents
    FROM calendar
)
WHERE requests + care_hours + carers_lost + incidents > 0
