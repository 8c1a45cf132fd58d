-- uses: municipality_summary, municipality_positions, state_context
WITH figures AS (
    SELECT state_key, indicator, municipality_key, name, value, state_median,
           CASE indicator WHEN 'care_load' THEN s.care_load WHEN 'pct_public_childcare' THEN s.pct_public_childcare END
               AS state_figure
    FROM municipality_positions JOIN municipality_summary USING (municipality_key) JOIN state_context s USING (state_key)
)
SELECT state_key, indicator,
       row_number() OVER (PARTITION BY state_key, indicator
                          ORDER BY value DESC NULLS LAST, strip_accents(name), municipality_key)::INT AS list_order,
       municipality_key, name, value, coalesce(state_figure, state_median) AS line_value,
       CASE WHEN state_figure IS NULL THEN 'median' ELSE 'state' END AS line_kind
FROM figures
