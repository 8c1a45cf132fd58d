-- uses: area_care_load
WITH tracts AS (
    SELECT area_key AS tract_key, area_key[:2] AS state_key, name, women_15_59,
           TRY_CAST(round(1000 * dependants / nullif(women_15_59, 0)) / 10 AS DECIMAL(5, 1)) AS care_load,
           geo_level, 'census' AS source
    FROM area_care_load
    WHERE geo_level = 'tract'
)
SELECT *, row_number() OVER (
              PARTITION BY state_key ORDER BY strip_accents(name) NULLS LAST, care_load DESC NULLS LAST, tract_key
          ) AS line_number
FROM tracts
