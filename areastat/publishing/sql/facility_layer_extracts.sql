-- uses: facility_map_layer, census_areas
WITH areas AS (
    SELECT area_key FROM census_areas WHERE geo_level IN ('state', 'municipality')
    UNION SELECT municipality_key FROM facility_map_layer
    UNION SELECT left(municipality_key, 2) FROM facility_map_layer
), extracts AS (
    SELECT area_key, unnest(['all', 'support']) AS layer_filter FROM areas
)
SELECT area_key, layer_filter,
       CASE WHEN id IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY area_key, layer_filter ORDER BY id) END AS list_order,
       id, name, facility_type, sector, staff_band, tract_key, is_support, lat, lon
FROM extracts LEFT JOIN facility_map_layer
    ON starts_with(municipality_key, area_key) AND (layer_filter = 'all' OR is_support)
