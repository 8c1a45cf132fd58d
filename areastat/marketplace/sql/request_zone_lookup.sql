-- uses: census_areas, tract_support_access
SELECT id AS request_id,
       CASE WHEN coalesce(ageb, '') = '' THEN 'missing' WHEN NOT regexp_full_match(ageb, '[0-9]{12}[0-9A-Z]') THEN 'malformed'
            WHEN area_key IS NOT NULL THEN 'found' ELSE 'unknown' END AS zone_status,
       CASE WHEN zone_status = 'found' THEN name END AS municipality_name,
       care_load, unsupported IS TRUE AS priority_zone
FROM care_requests
LEFT JOIN census_areas ON geo_level = 'tract' AND area_key = ageb
LEFT JOIN tract_support_access ON tract_key = ageb
