-- uses: census_counts
SELECT area_key, geo_level, name, pobtot AS population, p_0a2 + p_3a5 AS children_0_5, p_60ymas AS elders_60,
       pob65_mas AS elders_65, pcon_disc AS disabled, pcdisc_mot2 AS self_care_disabled,
       p3a5_noa AS out_of_school_3_5, psinder AS uninsured, tothog AS households, hogjef_f AS female_headed
FROM census_counts
