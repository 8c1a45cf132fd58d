-- uses: care_model_frame
WITH women AS (
    SELECT state_key, sum(weight * COLUMNS(['hours', 'age_15_24', 'age_50_59', 'urban'])) / sum(weight)
    FROM care_model_frame
    GROUP BY state_key
), homes AS (
    SELECT state_key,
           sum(weight * COLUMNS(['children_0_5', 'children_6_14', 'elders_60', 'disabled', 'household_size'])) / sum(weight),
           weighted_avg(female_head::INT, weight * household_size) AS female_head
    FROM household_composition
    GROUP BY state_key
), all_women AS (
    SELECT state_key, weighted_avg(((cond_aee = '1') IS TRUE)::INT, weight) AS employed,
           weighted_avg(CASE WHEN edad >= 15 THEN school_years END, weight) AS school_years
    FROM weighted_respondents
    WHERE sex = 'women' AND edad >= 12
    GROUP BY state_key
)
SELECT state_key, hours, children_0_5, children_6_14, elders_60, disabled, household_size, age_15_24, age_50_59,
       employed, school_years, female_head, urban
FROM women LEFT JOIN homes USING (state_key) LEFT JOIN all_women USING (state_key)
