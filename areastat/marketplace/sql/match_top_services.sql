-- uses: open_candidates
SELECT request_id, service_id,
       row_number() OVER (PARTITION BY request_id ORDER BY score DESC, tarifa_min, service_id)::INT AS list_order,
       score, zone_points, price_points
FROM open_candidates
QUALIFY list_order <= 10
