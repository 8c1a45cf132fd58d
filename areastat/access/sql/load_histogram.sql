-- uses: tract_support_access
WITH tracts AS (
    SELECT state_key, area_key, high_load, (2000 * dependants + women_15_59) // (2 * women_15_59) AS tenths
    FROM tract_support_access, unnest([state_key, municipality_key]) a(area_key)
), bins AS (
    SELECT state_key, unnest(generate_series(min(tenths) // 10, max(tenths) // 10)) AS bin_start,
           (min(tenths) FILTER (high_load) / 10)::DECIMAL(12, 1) AS threshold
    FROM tracts
    GROUP BY state_key
)
SELECT area_key, bin_start,
       count(*) FILTER (tenths // 10 = bin_start AND high_load) AS high_load_tracts,
       count(*) FILTER (tenths // 10 = bin_start AND NOT high_load) AS other_tracts,
       threshold
FROM tracts JOIN bins USING (state_key)
GROUP BY ALL
