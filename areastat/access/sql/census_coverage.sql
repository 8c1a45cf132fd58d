-- uses: census_areas, tract_centroids
SELECT m.area_key AS municipality_key, m.population, count(*) AS tracts,
       coalesce(sum(t.population), 0)::BIGINT AS tract_population,
       count(tract_key) AS located_tracts,
       100 * tract_population / nullif(m.population, 0) AS pct_in_tracts,
       100 * located_tracts / tracts AS pct_located,
       100 * coalesce(sum(t.population) FILTER (tract_key IS NOT NULL), 0) / nullif(tract_population, 0)
           AS pct_population_located
FROM census_areas m
JOIN census_areas t ON m.geo_level = 'municipality' AND t.geo_level = 'tract' AND t.area_key[:5] = m.area_key
LEFT JOIN tract_centroids ON tract_key = t.area_key
GROUP BY m.area_key, m.population
