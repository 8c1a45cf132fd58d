-- uses: care_model_frame
WITH padded AS (
    SELECT * EXCLUDE (person_key, household_key, state_key, weight) FROM care_model_frame
    UNION ALL BY NAME
    SELECT NULL::DOUBLE AS hours
)
SELECT "variable", count(value) AS women, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, max(value) AS max_value
FROM padded UNPIVOT INCLUDE NULLS (value FOR "variable" IN (COLUMNS(*)))
GROUP BY "variable"
