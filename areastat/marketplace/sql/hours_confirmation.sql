SELECT DISTINCT h.id AS entry_id, vinculacion_id AS link_id, fecha AS work_date, horas AS hours,
       confirmada_contratante OR (fecha <= DATE '2026-06-30' AND estado = 'aceptada') IS TRUE AS confirmed,
       CASE WHEN confirmed AND NOT confirmada_contratante THEN DATE '2026-06-30' END AS confirmed_on
FROM work_hours h LEFT JOIN match_decisions d ON d.id = vinculacion_id
