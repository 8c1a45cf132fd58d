-- uses: weighted_carers
WITH members AS (
    SELECT who, age, weight, p6_47,
           sum(weight) FILTER (age IS NOT NULL) OVER (PARTITION BY who ORDER BY age) AS up_to_age,
           sum(weight) FILTER (age IS NOT NULL) OVER (PARTITION BY who) AS with_age
    FROM weighted_carers, unnest(['all', sex]) s(who)
    WHERE who IS NOT NULL
)
SELECT who AS sex, count(*) AS respondents, sum(weight) / 1e6 AS millions,
       100 * sum(weight) / (SELECT sum(weight) FROM weighted_carers) AS pct_of_carers,
       min(age) FILTER (2 * up_to_age >= with_age) AS median_age,
       coalesce(sum(weight) FILTER (p6_47 = '1'), 0) / 1e6 AS would_care_paid_millions
FROM members
GROUP BY who
