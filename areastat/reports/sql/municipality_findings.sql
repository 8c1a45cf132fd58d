-- uses: municipality_summary, municipality_positions, load_spread, state_context
WITH spreads AS (
    SELECT *, round_even(round(100 * spread_ratio, 7), 0) AS hundredths FROM load_spread WHERE length(area_key) = 5
), findings(municipality_key, finding, base_order, value, highlighted) AS (
    SELECT municipality_key, finding, base_order, value, extreme
    FROM municipality_positions
    JOIN (VALUES ('care_load', 'load', 1), ('children_per_childcare', 'childcare', 4), ('elders_per_facility', 'elders', 5)
         ) plain(indicator, finding, base_order) USING (indicator)
    UNION ALL
    SELECT municipality_key, 'unsupported', 2, a.value, a.value > 0 AND (a.place <= 3 OR b.place <= 3)
    FROM municipality_positions a JOIN municipality_positions b USING (municipality_key)
    WHERE a.indicator = 'unsupported_tracts' AND b.indicator = 'pct_unsupported'
    UNION ALL
    SELECT area_key, 'inequality', 3, spread_ratio,
           (SELECT count(*) FROM spreads WHERE area_key[:2] = s.area_key[:2] AND hundredths > s.hundredths) < 2
    FROM spreads s
    WHERE spread_ratio IS NOT NULL AND tracts >= 10 AND area_key IN (SELECT municipality_key FROM municipality_summary)
    UNION ALL
    SELECT municipality_key, 'households', 6, a.value, a.extreme OR b.extreme
    FROM municipality_positions a JOIN municipality_positions b USING (municipality_key)
    WHERE a.indicator = 'pct_female_headed' AND b.indicator = 'pct_women_inactive'
    UNION ALL
    SELECT municipality_key, 'population', 7, 100 * m.women_15_59 / nullif(s.women_15_59, 0), false
    FROM municipality_summary m JOIN state_context s USING (state_key)
)
SELECT municipality_key, finding, value, highlighted,
       row_number() OVER (PARTITION BY municipality_key ORDER BY highlighted DESC, base_order)::INT AS list_order
FROM findings
