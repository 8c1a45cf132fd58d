WITH members AS (
    SELECT *, TRY_CAST(regexp_extract(edad, '^[ 0-9.eE+-]+$') AS DOUBLE) AS age,
           TRY_CAST(regexp_extract(fac_hog, '^[ 0-9.eE+-]+$') AS DOUBLE) AS own_weight
    FROM household_members
)
SELECT llavehog AS household_key, first(cve_ent ORDER BY llaveper) AS state_key, count(*)::INT AS household_size,
       (count(*) FILTER (age <= 5))::INT AS children_0_5,
       (count(*) FILTER (age BETWEEN 6 AND 14))::INT AS children_6_14,
       (count(*) FILTER (age >= 60))::INT AS elders_60,
       (count(*) FILTER (trim(p3_6_6) IN ('3', '4')))::INT AS disabled,
       (count(*) FILTER (age <= 5 OR trim(p3_6_6) IN ('3', '4')))::INT AS in_need,
       bool_or(trim(paren) = '1' AND trim(sexo) = '2') IS TRUE AS female_head,
       first(own_weight ORDER BY llaveper) FILTER (own_weight > 0) AS weight
FROM members
GROUP BY llavehog
