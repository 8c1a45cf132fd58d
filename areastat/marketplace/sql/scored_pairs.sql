-- Every request against every service. Points are null where they rule the pair out.
SELECT r.id AS request_id, s.id AS service_id, s.tarifa_min, r.estado = 'abierta' AS is_open,
       s.creado_en <= r.creado_en AS existed, r.tipo_cuidado = s.tipo_cuidado AS same_type,
       CASE WHEN coalesce(r.ageb, '') = '' OR coalesce(u.ageb, '') = '' THEN 10
            WHEN r.ageb = u.ageb THEN 40 WHEN left(r.ageb, 5) = left(u.ageb, 5) THEN 25 END AS zone_points,
       CASE WHEN tarifa_min > presupuesto_max OR tarifa_max < presupuesto_min THEN NULL
            WHEN tarifa_max <= presupuesto_max THEN 40 ELSE 25 END AS price_points,
       CASE WHEN same_type THEN 20 + zone_points + price_points END AS score
FROM care_requests r CROSS JOIN (care_services s LEFT JOIN app_users u ON u.id = s.cuidadora_id)
