-- uses: tract_support_access
SELECT area_key, count(*) AS tracts,
       quantile_cont(care_load, 0.1) AS p10, quantile_cont(care_load, 0.5) AS p50, quantile_cont(care_load, 0.9) AS p90,
       p90 / nullif(p10, 0) AS spread_ratio
FROM tract_support_access, unnest([state_key, municipality_key]) a(area_key)
GROUP BY area_key
