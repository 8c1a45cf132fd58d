-- uses: weighted_respondents
SELECT p.sex, count(weight) AS participants, weighted_avg(activ_prod_sin_cp, weight) AS hours,
       figure::DOUBLE AS published, hours - published AS difference,
       (round_even(round(10 * hours, 8), 0) = 10 * figure) IS TRUE AS reproduced
FROM (VALUES ('all', 59.6), ('women', 61.1), ('men', 58.0)) p(sex, figure)
LEFT JOIN weighted_respondents r ON activ_prod_sin_cp > 0 AND p.sex IN ('all', r.sex)
GROUP BY p.sex, figure
