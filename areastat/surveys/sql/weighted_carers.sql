-- The rows of the carer survey that carry weight, trimmed and typed.
SELECT CASE trim(sexo) WHEN '2' THEN 'women' WHEN '1' THEN 'men' END AS sex,
       TRY_CAST(regexp_extract(edad, '^[ 0-9.eE+-]+$') AS DOUBLE) AS age,
       TRY_CAST(regexp_extract(fac_cui, '^[ 0-9.eE+-]+$') AS DOUBLE) AS weight,
       nullif(trim(COLUMNS('^p[56]_')), '')
FROM carer_survey
WHERE weight > 0
