-- uses: weighted_respondents
WITH means AS (
    SELECT state_key, sex, count(*) AS respondents,
           weighted_avg(activ_merc, weight) AS market_hours,
           weighted_avg(trab_no_rem_hog, weight) AS housework_hours,
           weighted_avg(trab_no_rem_cuid_hog, weight) AS care_hours,
           housework_hours + care_hours AS unpaid_hours,
           market_hours + unpaid_hours AS total_hours
    FROM weighted_respondents
    WHERE cond_aee = '1' AND sex IS NOT NULL
    GROUP BY state_key, sex
)
SELECT *, (SELECT unpaid_hours FROM means WHERE state_key = m.state_key AND sex = 'women')
          - (SELECT unpaid_hours FROM means WHERE state_key = m.state_key AND sex = 'men') AS unpaid_gap
FROM means m
