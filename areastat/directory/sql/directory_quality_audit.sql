-- uses: directory_rows, census_areas
WITH verdicts AS (
    SELECT DISTINCT edition, id,
           count(*) OVER (PARTITION BY edition, id) > 1 AS repeated_id,
           NOT regexp_full_match(coalesce(activity_code, ''), '[0-9]{6}') AS bad_activity_code,
           length(municipality_code) < 3 AS short_municipality_code,
           NOT regexp_full_match(coalesce(tract_key, ''), '[0-9]{12}[0-9A-Z]') AS bad_tract_key,
           NOT bad_tract_key AND NOT EXISTS (FROM census_areas WHERE geo_level = 'tract' AND area_key = tract_key)
               AS unknown_tract,
           lat IS NULL AS not_located,
           listed_on IS NULL AS bad_listing_month
    FROM directory_rows
)
SELECT edition, rule, count(*) AS checked, count(*) FILTER (broken) AS violations, violations = 0 AS ok
FROM verdicts UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (edition, id))))
GROUP BY edition, rule
