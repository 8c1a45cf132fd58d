-- uses: links_with_parties
SELECT link_id, count(id) AS entries, count(*) FILTER (confirmada_contratante) AS confirmed_entries,
       coalesce(sum(horas), 0)::BIGINT AS total_hours,
       any_value(if(lowest_price <= highest_price, (lowest_price + highest_price) // 2, tarifa_min))::INT AS agreed_rate,
       total_hours * agreed_rate AS amount_due,
       CASE entries WHEN 0 THEN 'no_hours' WHEN confirmed_entries THEN 'paid' ELSE 'to_confirm' END AS payment_state
FROM links_with_parties LEFT JOIN (SELECT DISTINCT * FROM work_hours) ON vinculacion_id = link_id
GROUP BY link_id
