-- uses: tract_care_deserts
WITH tracts AS (
    SELECT state_key, measure, nearby,
           avg(nearby) OVER (PARTITION BY state_key, measure) AS state_mean,
           avg(nearby) OVER (PARTITION BY municipality_key, measure) AS municipality_mean
    FROM tract_care_deserts UNPIVOT (nearby FOR measure IN (childcare_1km, elder_care_1km))
)
SELECT state_key, measure, count(*) AS tracts, avg(nearby) AS mean_count,
       100 * sum((municipality_mean - state_mean) ^ 2) / nullif(sum((nearby - state_mean) ^ 2), 0) AS between_pct,
       100 - between_pct AS within_pct
FROM tracts
GROUP BY state_key, measure
