-- uses: weighted_carers
WITH weights AS (
    SELECT p5_6, sum(weight) FILTER (sex = 'women') AS women, sum(weight) FILTER (sex = 'men') AS men
    FROM weighted_carers
    WHERE sex IS NOT NULL AND p5_6 IS NOT NULL
    GROUP BY p5_6
)
SELECT p5_6 AS activity_code,
       CASE p5_6 WHEN '1' THEN 'worked' WHEN '2' THEN 'absent_from_job' WHEN '3' THEN 'sought_work'
                 WHEN '4' THEN 'retired' WHEN '5' THEN 'student' WHEN '6' THEN 'home' WHEN '7' THEN 'unable'
                 WHEN '8' THEN 'other' END AS activity,
       coalesce(100 * women / sum(women) OVER (), 0) AS pct_women,
       coalesce(100 * men / sum(men) OVER (), 0) AS pct_men
FROM weights
