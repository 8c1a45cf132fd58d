-- uses: time_use_gender_gap, double_workday, women_care_by_group, time_use_activity_table
WITH ratios AS (
    FROM time_use_gender_gap WHERE starts_with(activity, 'cuid_') AND hours_ratio IS NOT NULL
), widest AS (
    SELECT DISTINCT ON (state_key) state_key, activity AS widest_activity, hours_ratio AS widest_ratio
    FROM ratios
    WHERE women_participants >= 100
    ORDER BY hours_ratio DESC, activity
), groups AS (
    SELECT state_key, breakdown, group_label,
           round_even(round(10 * hours, 8), 0) AS hours, round_even(round(10 * pct_caring, 8), 0) AS pct
    FROM women_care_by_group
    WHERE reliable
), care AS (
    SELECT scope, round_even(round(10 * hours, 8), 0) AS hours, round_even(round(10 * pct_doing, 8), 0) AS pct
    FROM time_use_activity_table
    WHERE sex = 'women' AND activity = 'trab_no_rem_cuid_hog'
)
SELECT state_key, (SELECT max(unpaid_gap) FROM double_workday WHERE state_key = s.state_key) AS unpaid_gap,
       widest_activity, widest_ratio,
       (SELECT coalesce(list(activity ORDER BY activity), []) FROM ratios
        WHERE state_key = s.state_key AND women_participants < 100 AND hours_ratio >= widest_ratio) AS fragile_activities,
       (SELECT first(group_label ORDER BY hours DESC, group_label) FROM groups
        WHERE state_key = s.state_key AND breakdown = 'age' AND hours IS NOT NULL) AS peak_age_group,
       (SELECT pct FROM groups WHERE state_key = s.state_key AND group_label = 'employed')
           > (SELECT pct FROM groups WHERE state_key = s.state_key AND group_label = 'home') AS employed_care_more,
       own.pct < nation.pct AS fewer_care_than_nation,
       own.hours < nation.hours AS fewer_hours_than_nation
FROM (SELECT DISTINCT state_key FROM time_use_gender_gap) s
LEFT JOIN widest USING (state_key)
JOIN care own ON own.scope = state_key
JOIN care nation ON nation.scope = 'national'
