-- uses: area_care_load, facilities_within_1km
WITH tracts AS (
    SELECT tract_key, tract_key[:2] AS state_key, tract_key[:5] AS municipality_key, women_15_59, dependants,
           care_load, pct_female_headed, pct_women_inactive, lat, lon, childcare_1km, support_1km,
           care_load >= quantile_cont(care_load, 0.75) OVER (PARTITION BY tract_key[:2]) AS high_load
    FROM area_care_load JOIN facilities_within_1km ON area_key = tract_key
    WHERE geo_level = 'tract' AND women_15_59 >= 100 AND care_load IS NOT NULL
)
SELECT *, high_load AND childcare_1km = 0 AS no_childcare, high_load AND support_1km = 0 AS unsupported FROM tracts
