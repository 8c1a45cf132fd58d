-- uses: weighted_carers
WITH answers AS (
    FROM (SELECT *, p6_42 AS searched FROM weighted_carers WHERE sex = 'women')
    UNPIVOT INCLUDE NULLS (answer FOR question IN (COLUMNS('^p6_')))
), shares AS (
    SELECT CASE question WHEN 'p6_42' THEN 'search' ELSE 'preference' END AS theme, answer AS category,
           sum(weight) AS chosen, sum(sum(weight)) OVER (PARTITION BY question) AS base_weight
    FROM answers
    WHERE question IN ('p6_42', 'p6_46') AND answer IS NOT NULL
    GROUP BY question, answer
    UNION ALL
    SELECT CASE WHEN question LIKE 'p6_45%' THEN 'reasons' ELSE 'willingness' END, question,
           coalesce(sum(weight) FILTER (answer = '1'), 0), sum(weight)
    FROM answers
    WHERE (question LIKE 'p6_45%' AND searched = '2') OR question IN ('p6_47', 'p6_48')
    GROUP BY question
)
SELECT theme, category, 100 * chosen / base_weight AS pct, base_weight, theme = 'reasons' AS multiple_response,
       row_number() OVER (PARTITION BY theme ORDER BY round(chosen / base_weight, 11) DESC, category)::INT AS list_order,
       'national' AS geo_level
FROM shares
