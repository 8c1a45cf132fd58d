-- uses: directory_rows
WITH support AS (
    SELECT area_key, edition, facility_type, sector, id
    FROM directory_rows, unnest([state_key, municipality_key]) a(area_key)
    WHERE is_support
)
SELECT area_key, edition, edition[:4] || CASE WHEN edition[6:] <= '06' THEN '-S1' ELSE '-S2' END AS semester,
       facility_type, sector, count(DISTINCT id) AS facilities
FROM (SELECT DISTINCT area_key FROM support)
CROSS JOIN (SELECT DISTINCT edition FROM directory_rows)
CROSS JOIN unnest(['childcare', 'elder_home', 'day_centre']) t(facility_type)
CROSS JOIN unnest(['private', 'public']) s(sector)
LEFT JOIN support USING (area_key, edition, facility_type, sector)
GROUP BY ALL
