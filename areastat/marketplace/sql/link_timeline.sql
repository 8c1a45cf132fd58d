-- uses: link_ledger
WITH sides AS (
    SELECT link_id, side, link_state, entries, payment_state,
           EXISTS (FROM follow_ups WHERE vinculacion_id = link_id AND tipo IN ('todo_bien', 'problema')) AS checked_in,
           EXISTS (FROM follow_ups WHERE vinculacion_id = link_id AND tipo = 'evaluacion' AND usuario_id = party) AS rated
    FROM links_with_parties JOIN link_ledger USING (link_id),
         (VALUES ('requester', solicitante_id), ('carer', cuidadora_id)) s(side, party)
), steps AS (
    FROM sides, (VALUES ('request', 1, true), ('answer', 2, link_state = 'aceptada'), ('meeting', 3, entries > 0),
                        ('payment', 4, payment_state = 'paid'), ('check_in', 5, checked_in), ('rating', 6, rated)
                ) s(step, step_order, met)
)
SELECT link_id, side, step, step_order,
       CASE WHEN met THEN 'done'
            WHEN link_state != 'rechazada' AND step_order = min(step_order) OVER (PARTITION BY link_id, side, met)
            THEN 'current' ELSE 'pending' END AS status
FROM steps
