-- uses: care_facilities
SELECT id, name, facility_type, sector, staff_band, municipality_key, CASE WHEN tract_known THEN tract_key END AS tract_key,
       is_support, lat, lon, 'tract' AS geo_level, 'establishments' AS source
FROM care_facilities f
WHERE f.tract_key IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
