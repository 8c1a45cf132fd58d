-- uses: municipality_summary, state_context
WITH points AS (
    SELECT municipality_key, m.care_load::DOUBLE AS care_load, children_per_childcare::DOUBLE AS children_per_childcare,
           median_load, median_children_per_childcare AS median_pressure,
           (m.care_load > median_load AND m.children_per_childcare > median_pressure) IS TRUE AS double_pressure
    FROM municipality_summary m JOIN state_context USING (state_key)
)
SELECT *, CASE WHEN double_pressure THEN row_number() OVER (
              PARTITION BY municipality_key[:2], double_pressure ORDER BY care_load DESC, municipality_key
          ) END::INT AS list_order
FROM points
