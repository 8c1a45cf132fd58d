-- uses: census_totals, tract_support_access
WITH known AS (
    SELECT tract_key,
           (p_0a2 + p_3a5) / nullif(tothog, 0) AS children_0_5,
           (p_6a11 + p_12a14) / nullif(tothog, 0) AS children_6_14,
           p_60ymas / nullif(tothog, 0) AS elders_60,
           pcdisc_mot2 / nullif(tothog, 0) AS disabled,
           prom_ocup AS household_size,
           (p_15a17_f + p_18a24_f) / (p_15ymas_f - p_60ymas_f) AS age_15_24,
           (p_15ymas_f - p_60ymas_f - p_15a49_f) / (p_15ymas_f - p_60ymas_f) AS age_50_59,
           pocupada_f / nullif(p_12ymas_f, 0) AS employed,
           graproes_f AS school_years,
           phogjef_f / nullif(pobhog, 0) AS female_head,
           1::DOUBLE AS urban
    FROM tract_support_access JOIN census_totals ON area_key = tract_key
)
SELECT tract_key,
       CASE WHEN COLUMNS(* EXCLUDE tract_key) IS NULL
            THEN median(COLUMNS(* EXCLUDE tract_key)) OVER (PARTITION BY tract_key[:5])
            ELSE COLUMNS(* EXCLUDE tract_key) END,
       known.children_0_5 + known.children_6_14 + known.elders_60 + known.disabled + known.household_size
           + known.age_15_24 + known.age_50_59 + known.employed + known.school_years + known.female_head IS NULL AS imputed
FROM known
