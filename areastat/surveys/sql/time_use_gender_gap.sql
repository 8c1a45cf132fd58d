-- uses: activity_participation
SELECT w.scope AS state_key, w.activity, w.participants AS women_participants, w.pct_doing AS pct_women,
       w.hours AS hours_women, m.hours AS hours_men,
       TRY_CAST(round_even(100 * round_even(round(10 * w.hours, 8), 0) / nullif(round_even(round(10 * m.hours, 8), 0), 0),
                           0) / 100 AS DECIMAL(4, 2)) AS hours_ratio,
       w.hours_per_person / nullif(m.hours_per_person, 0) AS burden_ratio
FROM activity_participation w
LEFT JOIN activity_participation m ON m.scope = w.scope AND m.activity = w.activity AND m.sex = 'men'
WHERE w.sex = 'women' AND w.scope != 'national'
