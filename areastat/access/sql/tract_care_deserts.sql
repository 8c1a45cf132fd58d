-- uses: census_areas, facilities_within_1km
SELECT tract_key, tract_key[:2] AS state_key, tract_key[:5] AS municipality_key, children_0_5, elders_60, lat, lon,
       childcare_1km, elder_care_1km,
       (childcare_1km = 0 AND children_0_5 >= quantile_cont(children_0_5, 0.75) OVER state) IS TRUE AS child_desert,
       (elder_care_1km = 0 AND elders_60 >= quantile_cont(elders_60, 0.75) OVER state) IS TRUE AS elder_desert
FROM census_areas JOIN facilities_within_1km ON area_key = tract_key
WHERE geo_level = 'tract'
WINDOW state AS (PARTITION BY tract_key[:2])
