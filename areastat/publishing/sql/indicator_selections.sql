-- uses: time_use_activity_table, women_care_by_group, carer_survey_themes
WITH answers AS (
    SELECT 'time_use_activity_table' AS table_name, concat_ws('|', a, b, c) AS selection, false AS refused,
           scope || '|' || sex || '|' || activity AS row_key, pct_doing AS value,
           [(scope = 'national')::VARCHAR, scope, (sex = 'men')::VARCHAR, list_position(
               ['trab_no_rem_cuid_hog', 'cuid_int_0a5_sin_cp', 'cuid_int_60mas_sin_cp', 'cuid_esp_int_hog_sin_cp'], activity
           )::VARCHAR] AS place
    FROM (SELECT scope AS a FROM time_use_activity_table UNION SELECT '*')
    CROSS JOIN (SELECT sex AS b FROM time_use_activity_table UNION SELECT '*')
    CROSS JOIN (SELECT unnest(['*', 'cuid_']) AS c)
    LEFT JOIN time_use_activity_table ON a IN ('*', scope) AND b IN ('*', sex) AND (c = '*' OR starts_with(activity, c))
    UNION ALL
    SELECT 'women_care_by_group', concat_ws('|', a, b), b = '*',
           state_key || '|' || breakdown || '|' || group_label, pct_caring,
           [state_key, coalesce(
               list_position(['employed', 'home', 'student', 'retired', 'unemployed', 'other'], group_label)::VARCHAR, group_label
           )]
    FROM (SELECT state_key AS a FROM women_care_by_group UNION SELECT '*')
    CROSS JOIN (SELECT breakdown AS b FROM women_care_by_group UNION SELECT '*')
    LEFT JOIN women_care_by_group ON a IN ('*', state_key) AND b = breakdown
    UNION ALL
    SELECT 'carer_survey_themes', a, false, theme || '|' || category, pct,
           [list_position(['search', 'reasons', 'preference', 'willingness'], theme)::VARCHAR, printf('%09d', list_order)]
    FROM (SELECT theme AS a FROM carer_survey_themes UNION SELECT '*')
    LEFT JOIN carer_survey_themes ON a IN ('*', theme)
)
SELECT table_name, selection,
       CASE WHEN row_key IS NULL THEN 0 ELSE row_number() OVER (PARTITION BY table_name, selection ORDER BY place) END::INT AS list_order,
       CASE WHEN refused THEN 'refused' WHEN row_key IS NULL THEN 'empty' ELSE 'ok' END AS status, row_key, value
FROM answers
