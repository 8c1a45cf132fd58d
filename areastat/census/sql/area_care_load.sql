-- uses: census_counts
SELECT area_key, geo_level, name,
       p_15ymas_f - p_60ymas_f AS women_15_59,
       p_0a2 + p_3a5 + pcdisc_mot2 AS dependants,
       100 * dependants / nullif(women_15_59, 0) AS care_load,
       100 * hogjef_f / nullif(tothog, 0) AS pct_female_headed,
       100 * pe_inac_f / nullif(p_12ymas_f, 0) AS pct_women_inactive
FROM census_counts
