-- uses: time_use_gender_gap, double_workday, area_care_load, support_gap_funnel, carer_survey_themes
WITH numbers(scope, figure, value, unit, source) AS (
    SELECT state_key, figure, value, unit, 'time_use'
    FROM time_use_gender_gap,
         (VALUES ('pct_women', pct_women, '%'), ('hours_women', hours_women, 'hours'), ('hours_men', hours_men, 'hours')
         ) f(figure, value, unit)
    WHERE activity = 'trab_no_rem_cuid_hog'
    UNION ALL
    SELECT state_key, 'workday_' || sex, total_hours, 'hours', 'time_use' FROM double_workday
    UNION ALL
    SELECT DISTINCT state_key, 'unpaid_gap', unpaid_gap, 'hours', 'time_use' FROM double_workday
    UNION ALL
    SELECT area_key, 'care_load', care_load, 'per_100_women', 'census' FROM area_care_load WHERE geo_level = 'state'
    UNION ALL
    SELECT area_key, 'unsupported_' || unit, value, unit, 'census+establishments'
    FROM support_gap_funnel UNPIVOT (value FOR unit IN (tracts, women))
    WHERE stage = 'unsupported' AND length(area_key) = 2
    UNION ALL
    SELECT 'national', figure, pct, '%', 'carer_survey'
    FROM carer_survey_themes
    JOIN (VALUES ('pct_searched', 'search', '1'), ('pct_prefers_home', 'preference', '1'),
                 ('pct_would_care_paid', 'willingness', 'p6_47')) f(figure, theme, category) USING (theme, category)
)
SELECT scope, figure, (round(round(10 * value, 8)) / 10)::DECIMAL(12, 1) AS value_num, NULL AS value_text, unit,
       if(scope = 'national', 'national', 'state') AS geo_level, source
FROM numbers
WHERE value IS NOT NULL
UNION ALL
SELECT area_key[:2], 'top_municipality', NULL, first(name ORDER BY care_load DESC, area_key) AS top, 'text', 'state', 'census'
FROM area_care_load
WHERE geo_level = 'municipality' AND care_load IS NOT NULL
GROUP BY area_key[:2]
HAVING top IS NOT NULL
