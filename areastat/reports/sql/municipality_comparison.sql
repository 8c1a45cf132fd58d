-- uses: municipality_summary
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY state_key ORDER BY unsupported_tracts DESC, municipality_key) AS place,
           CASE WHEN count(children_per_childcare) OVER (PARTITION BY state_key) > 1
                THEN children_per_childcare::DOUBLE END AS pressure
    FROM municipality_summary
)
SELECT state_key,
       coalesce(list(municipality_key ORDER BY place) FILTER (place <= 3 AND unsupported_tracts > 0), []) AS top_three,
       100 * sum(unsupported_tracts) FILTER (place = 1) / nullif(sum(unsupported_tracts), 0) AS pct_top_one,
       100 * sum(unsupported_tracts) FILTER (place <= 3) / nullif(sum(unsupported_tracts), 0) AS pct_top_three,
       count(*) FILTER (unsupported_tracts > 0) AS affected,
       count(*) FILTER (high_load_tracts > 0 AND unsupported_tracts = 0) AS covered,
       count(*) - affected - covered AS no_high_load,
       first(municipality_key ORDER BY pressure, municipality_key) FILTER (pressure IS NOT NULL) AS least_pressed,
       first(municipality_key ORDER BY pressure DESC, municipality_key) FILTER (pressure IS NOT NULL) AS most_pressed,
       max(pressure) / nullif(min(pressure), 0) AS pressure_ratio,
       first(municipality_key ORDER BY elders_per_facility DESC, municipality_key)
           FILTER (elders_per_facility IS NOT NULL) AS most_elder_pressed
FROM ranked
GROUP BY state_key
