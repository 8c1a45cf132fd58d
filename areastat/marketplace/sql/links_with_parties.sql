-- The links whose request and service exist.
SELECT d.id AS link_id, d.estado AS link_state, solicitante_id, cuidadora_id, s.tipo_cuidado, tarifa_min,
       greatest(tarifa_min, presupuesto_min)::BIGINT AS lowest_price, least(tarifa_max, presupuesto_max) AS highest_price
FROM match_decisions d JOIN care_requests r ON r.id = solicitud_id JOIN care_services s ON s.id = servicio_id
WHERE d.estado IS NOT NULL
