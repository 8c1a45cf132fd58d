-- uses: scored_pairs
WITH pieces AS (
    SELECT schedule, regexp_replace(piece, '^\s+|\s+$', '', 'g') AS piece
    FROM (SELECT horario FROM care_requests UNION SELECT disponibilidad FROM care_services) texts(schedule),
         unnest(regexp_split_to_array(lower(schedule), '[,;/]|\s+y\s+')) p(piece)
), slots AS (
    SELECT schedule, list(DISTINCT slot ORDER BY slot) AS slots
    FROM (SELECT schedule, if(starts_with(piece, 'fines'), piece, regexp_replace(piece, 's$', '')) AS slot FROM pieces)
    WHERE slot != ''
    GROUP BY schedule
)
SELECT d.id AS decision_id, same_type,
       CASE zone_points WHEN 40 THEN 'full' WHEN 25 THEN 'partial' WHEN 10 THEN 'unknown' ELSE 'none' END AS zone_fit,
       CASE price_points WHEN 40 THEN 'full' WHEN 25 THEN 'partial' ELSE 'none' END AS price_fit,
       score, coalesce(wanted.slots, []) AS wanted_slots, coalesce(offered.slots, []) AS offered_slots,
       list_has_any(wanted.slots, offered.slots) AS schedule_fits
FROM match_decisions d
JOIN scored_pairs ON request_id = solicitud_id AND service_id = servicio_id
JOIN care_requests r ON r.id = request_id
JOIN care_services s ON s.id = service_id
LEFT JOIN slots wanted ON wanted.schedule = horario
LEFT JOIN slots offered ON offered.schedule = disponibilidad
