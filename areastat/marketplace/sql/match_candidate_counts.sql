-- uses: open_candidates
SELECT id AS request_id, count(service_id) AS candidates,
       count(*) FILTER (zone_points = 40) AS same_tract,
       count(*) FILTER (zone_points = 25) AS same_municipality,
       count(*) FILTER (zone_points = 10) AS zone_unknown,
       count(*) FILTER (price_points = 40) AS within_budget,
       max(score) AS best_score
FROM care_requests LEFT JOIN open_candidates ON request_id = id
WHERE estado = 'abierta'
GROUP BY id
