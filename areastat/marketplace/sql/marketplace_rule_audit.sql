-- uses: links_with_parties
WITH entries AS (
    SELECT 'work_hours' AS table_name, id, vinculacion_id FROM work_hours
    UNION
    SELECT 'follow_ups', id, vinculacion_id FROM follow_ups
), ratings AS (
    FROM follow_ups WHERE tipo = 'evaluacion'
)
SELECT 'match_decisions' AS table_name, later.id AS record_id, 'decided_twice' AS rule
FROM match_decisions later JOIN match_decisions earlier USING (solicitud_id, servicio_id)
WHERE earlier.id < later.id
UNION
SELECT 'match_decisions', id, 'missing_reference' FROM match_decisions
WHERE solicitud_id NOT IN (SELECT id FROM care_requests) OR servicio_id NOT IN (SELECT id FROM care_services)
UNION
SELECT 'match_decisions', d.id, 'type_mismatch'
FROM match_decisions d JOIN care_requests r ON r.id = solicitud_id JOIN care_services s ON s.id = servicio_id
WHERE r.tipo_cuidado != s.tipo_cuidado
UNION
SELECT 'match_decisions', id, 'bad_answer_time' FROM match_decisions
WHERE estado IN ('aceptada', 'rechazada') AND (respondida_en IS NULL OR respondida_en < creado_en)
UNION
SELECT table_name, e.id, CASE WHEN estado IS NULL THEN 'missing_reference' ELSE 'not_accepted' END
FROM entries e LEFT JOIN match_decisions d ON d.id = vinculacion_id
WHERE estado IS DISTINCT FROM 'aceptada'
UNION
SELECT 'follow_ups', id, 'outsider' FROM follow_ups JOIN links_with_parties ON link_id = vinculacion_id
WHERE usuario_id NOT IN (solicitante_id, cuidadora_id)
UNION
SELECT 'follow_ups', later.id, 'rated_twice'
FROM ratings later JOIN ratings earlier USING (vinculacion_id, usuario_id)
WHERE earlier.id < later.id
UNION
SELECT 'follow_ups', id, 'bad_score' FROM ratings WHERE puntuacion IS NULL OR puntuacion NOT BETWEEN 1 AND 5
