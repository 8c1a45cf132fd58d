-- uses: census_areas, care_facilities
SELECT area_key AS municipality_key, a.name, population, children_0_5, elders_60,
       count(*) FILTER (facility_type = 'childcare') AS childcare,
       count(*) FILTER (facility_type IN ('elder_home', 'day_centre')) AS elder_care,
       children_0_5 / nullif(childcare, 0) AS children_per_childcare,
       elders_60 / nullif(elder_care, 0) AS elders_per_facility,
       100 * elders_60 / nullif(population, 0) AS pct_60_plus,
       100 * count(*) FILTER (facility_type = 'childcare' AND sector = 'public') / nullif(childcare, 0)
           AS pct_public_childcare
FROM census_areas a LEFT JOIN care_facilities f ON f.municipality_key = area_key
WHERE geo_level = 'municipality'
GROUP BY area_key, a.name, population, children_0_5, elders_60
