-- uses: census_areas, tract_support_access
SELECT area_key AS municipality_key, layer_filter, count(tract_key) AS tracts,
       coalesce(list(tract_key ORDER BY tract_key) FILTER (tract_key IS NOT NULL), []) AS tract_keys,
       if(tracts > 0, ['census+establishments'], []) AS sources, if(tracts > 0, ['tract'], []) AS geo_levels,
       true AS exploratory
FROM census_areas
CROSS JOIN unnest(['all', 'unsupported']) f(layer_filter)
LEFT JOIN tract_support_access t ON t.municipality_key = area_key AND (layer_filter = 'all' OR unsupported)
WHERE geo_level = 'municipality'
GROUP BY area_key, layer_filter
