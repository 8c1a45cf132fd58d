-- uses: tract_care_deserts
SELECT state_key, measure, count(*) AS tracts, count(*) FILTER (nearby = 0) AS tracts_without,
       avg(nearby) AS mean_count, stddev_samp(nearby) AS std_count, min(nearby) AS min_count, max(nearby) AS max_count,
       quantile_cont(nearby, 0.25) AS p25, quantile_cont(nearby, 0.5) AS p50, quantile_cont(nearby, 0.75) AS p75
FROM tract_care_deserts UNPIVOT (nearby FOR measure IN (childcare_1km, elder_care_1km))
GROUP BY state_key, measure
