-- uses: latest_establishments, census_areas
SELECT id, name, facility_type, sector, staff_band, state_key, municipality_key, tract_key,
       EXISTS (FROM census_areas WHERE geo_level = 'tract' AND area_key = tract_key) AS tract_known,
       is_support, lat, lon, listed_on
FROM latest_establishments
WHERE facility_type IS NOT NULL
