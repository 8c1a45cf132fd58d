-- uses: directory_rows
WITH steps AS (
    SELECT edition, lag(edition) OVER (ORDER BY edition) AS previous_edition
    FROM (SELECT DISTINCT edition FROM directory_rows)
    QUALIFY previous_edition IS NOT NULL
), lives AS (
    SELECT state_key, facility_type, id, list(edition) AS listed FROM directory_rows WHERE is_support GROUP BY ALL
)
SELECT state_key, facility_type, edition, previous_edition,
       count(id) FILTER (list_contains(listed, edition) AND list_contains(listed, previous_edition)) AS stayed,
       count(id) FILTER (list_contains(listed, edition)) - stayed AS entered,
       count(id) FILTER (list_contains(listed, previous_edition)) - stayed AS exited,
       count(id) FILTER (list_contains(listed, edition) AND NOT list_contains(listed, previous_edition)
                         AND list_min(listed) < previous_edition) AS returned
FROM (SELECT DISTINCT state_key FROM lives)
CROSS JOIN unnest(['childcare', 'elder_home', 'day_centre']) t(facility_type)
CROSS JOIN steps
LEFT JOIN lives USING (state_key, facility_type)
GROUP BY state_key, facility_type, edition, previous_edition
