-- uses: weighted_respondents
WITH members AS (
    SELECT scope, sex, est_dis, upm_dis, weight, trab_no_rem_cuid_hog AS spent
    FROM weighted_respondents, unnest([state_key, 'national']) s(scope)
    WHERE sex IS NOT NULL AND trab_no_rem_cuid_hog IS NOT NULL
), means AS (
    SELECT scope, sex, count(*) AS respondents, weighted_avg(spent, weight) AS hours, sum(weight) AS total
    FROM members
    GROUP BY ALL
), scores AS (
    SELECT scope, sex, est_dis, upm_dis, coalesce(sum(weight * (spent - hours) / total), 0) AS z
    FROM means
    CROSS JOIN (SELECT DISTINCT est_dis, upm_dis FROM weighted_respondents)
    LEFT JOIN members USING (scope, sex, est_dis, upm_dis)
    GROUP BY ALL
), strata AS (
    SELECT scope, sex, est_dis, coalesce(count(*) * var_samp(z), 0) AS variance FROM scores GROUP BY ALL
)
SELECT scope, sex, respondents, hours, sqrt(sum(variance)) AS standard_error,
       100 * standard_error / nullif(hours, 0) AS cv_pct
FROM means JOIN strata USING (scope, sex)
GROUP BY scope, sex, respondents, hours
