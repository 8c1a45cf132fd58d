SELECT id AS user_id, perfil AS profile,
       (SELECT coalesce(list(id ORDER BY id), []) FROM care_services WHERE cuidadora_id = u.id) AS service_ids,
       (SELECT coalesce(list(id ORDER BY id), []) FROM care_requests WHERE solicitante_id = u.id) AS request_ids
FROM app_users u
