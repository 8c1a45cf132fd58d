-- uses: link_timeline
WITH sides AS (
    SELECT link_id, side, if(side = 'carer', cuidadora_id, solicitante_id) AS user_id, link_state,
           max(step) FILTER (status = 'current') AS current_step, (count(*) FILTER (status = 'done'))::INT AS steps_done
    FROM link_timeline JOIN links_with_parties USING (link_id)
    GROUP BY ALL
)
SELECT sides.*, total_hours, amount_due, payment_state,
       (SELECT count(DISTINCT id) FROM follow_ups
        WHERE vinculacion_id = link_id AND tipo IN ('todo_bien', 'problema')) AS check_ins,
       (SELECT count(DISTINCT id) FROM follow_ups
        WHERE vinculacion_id = link_id AND tipo = 'problema') AS problems,
       (SELECT first(puntuacion ORDER BY id) FROM follow_ups
        WHERE vinculacion_id = link_id AND usuario_id = user_id AND tipo = 'evaluacion') AS own_score
FROM sides JOIN link_ledger USING (link_id)
