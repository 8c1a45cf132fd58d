-- Every table gets one more row of nulls, taken off again below, so that an empty table keeps its columns.
WITH cells AS (
    SELECT 'establishments' AS table_name, * FROM (FROM establishments UNION ALL BY NAME SELECT NULL AS id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'census', * FROM (FROM census UNION ALL BY NAME SELECT NULL AS entidad)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'time_use', * FROM (FROM time_use UNION ALL BY NAME SELECT NULL AS llaveper)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'household_members', * FROM (FROM household_members UNION ALL BY NAME SELECT NULL AS llaveper)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'carer_survey', * FROM (FROM carer_survey UNION ALL BY NAME SELECT NULL AS llavecui)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), frequencies AS (
    SELECT table_name, column_name, nullif(trim(cell), '') AS value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT - 1 AS row_count, max(n) FILTER (value IS NULL) - 1 AS missing,
       count(value) AS distinct_values,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       starts_with(column_name, 'fac') AS is_weight,
       column_name IN ('ent', 'cve_ent', 'entidad', 'mun', 'cve_mun', 'tloc', 't_loc', 'cvegeo') AS is_geographic
FROM frequencies
GROUP BY table_name, column_name
