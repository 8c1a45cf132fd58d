-- uses: weighted_respondents
SELECT state_key, breakdown, group_label, count(*) AS respondents, respondents >= 60 AS reliable,
       weighted_avg(trab_no_rem_cuid_hog, weight) AS hours,
       100 * coalesce(sum(weight) FILTER (trab_no_rem_cuid_hog > 0), 0) / sum(weight) AS pct_caring
FROM weighted_respondents,
     (VALUES ('age', CASE WHEN edad <= 11 THEN NULL WHEN edad <= 17 THEN '12-17' WHEN edad <= 29 THEN '18-29'
                          WHEN edad <= 44 THEN '30-44' WHEN edad <= 59 THEN '45-59' WHEN edad <= 120 THEN '60+' END),
             ('status', CASE cond_aee WHEN '1' THEN 'employed' WHEN '2' THEN 'unemployed' WHEN '3' THEN 'retired'
                                      WHEN '4' THEN 'student' WHEN '5' THEN 'home' WHEN '6' THEN 'other' END)
     ) b(breakdown, group_label)
WHERE sex = 'women' AND group_label IS NOT NULL
GROUP BY state_key, breakdown, group_label
