-- uses: time_use_activity_table, carer_survey_themes
WITH activities AS (
    SELECT activity, max(pct_doing) FILTER (sex = 'women') AS pct,
           max(hours) FILTER (sex = 'women') AS women, max(hours) FILTER (sex = 'men') AS men
    FROM time_use_activity_table
    WHERE scope = 'national'
    GROUP BY activity
), heaviest AS (
    FROM activities WHERE activity != 'trab_no_rem_cuid_hog' ORDER BY round(women, 9) DESC NULLS LAST, activity LIMIT 1
), findings(finding, subject, value, source) AS (
    SELECT finding, activity, value, 'time_use'
    FROM activities, (VALUES ('women_caring', pct), ('women_hours', women), ('men_hours', men)) f(finding, value)
    WHERE activity = 'trab_no_rem_cuid_hog'
    UNION ALL
    SELECT finding, activity, value, 'time_use'
    FROM heaviest, (VALUES ('most_intensive', women), ('most_intensive_ratio', women / men)) f(finding, value)
    UNION ALL
    SELECT finding, category, pct, 'carer_survey'
    FROM carer_survey_themes
    JOIN (VALUES ('searched', 'search', '1'), ('prefers_home', 'preference', '1'), ('would_not_hire', 'preference', '5'),
                 ('would_care_paid', 'willingness', 'p6_47'), ('would_train', 'willingness', 'p6_48')
         ) f(finding, theme, category) USING (theme, category)
    UNION ALL
    SELECT ['first_reason', 'second_reason'][list_order], category, pct, 'carer_survey'
    FROM carer_survey_themes
    WHERE theme = 'reasons' AND list_order <= 2
)
SELECT finding, subject, value, 'national' AS geo_level, source FROM findings WHERE value IS NOT NULL
