-- uses: weighted_respondents, household_composition
SELECT llaveper AS person_key, household_key, r.state_key, r.weight, trab_no_rem_cuid_hog AS hours,
       children_0_5::DOUBLE AS children_0_5, children_6_14::DOUBLE AS children_6_14, elders_60::DOUBLE AS elders_60,
       disabled::DOUBLE AS disabled, household_size::DOUBLE AS household_size,
       (edad BETWEEN 15 AND 24)::DOUBLE AS age_15_24, (edad BETWEEN 50 AND 59)::DOUBLE AS age_50_59,
       ((cond_aee = '1') IS TRUE)::DOUBLE AS employed, school_years, female_head::DOUBLE AS female_head,
       ((tloc = '1') IS TRUE)::DOUBLE AS urban
FROM weighted_respondents r JOIN household_composition ON household_key = llavehog
WHERE sex = 'women' AND edad BETWEEN 15 AND 59 AND school_years IS NOT NULL AND trab_no_rem_cuid_hog IS NOT NULL
