-- uses: weighted_respondents
SELECT scope, sex, activity, count(*) FILTER (spent > 0) AS participants, participants < 100 AS low_precision,
       100 * coalesce(sum(weight) FILTER (spent > 0), 0) / sum(weight) AS pct_doing,
       sum(weight * spent) FILTER (spent > 0) / sum(weight) FILTER (spent > 0) AS hours,
       coalesce(pct_doing / 100 * hours, 0) AS hours_per_person
FROM weighted_respondents UNPIVOT INCLUDE NULLS (spent FOR activity IN (COLUMNS('^(trab|cuid)_'))) r,
     unnest([state_key, 'national']) s(scope)
WHERE sex IS NOT NULL
GROUP BY scope, sex, activity
