-- uses: links_with_parties
SELECT link_id, box, user_id, row_number() OVER (PARTITION BY user_id, box ORDER BY link_id DESC) AS list_order,
       link_state, tipo_cuidado AS care_type, nombre AS other_name,
       CASE WHEN link_state = 'aceptada' THEN email END AS contact
FROM links_with_parties
CROSS JOIN (VALUES ('sent', solicitante_id, cuidadora_id), ('received', cuidadora_id, solicitante_id)) b(box, user_id, other)
LEFT JOIN app_users ON id = other
