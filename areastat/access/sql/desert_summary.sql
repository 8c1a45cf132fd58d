-- uses: tract_care_deserts, census_areas
SELECT municipality_key, name, count(*) AS tracts,
       count(*) FILTER (child_desert) AS child_deserts,
       count(*) FILTER (elder_desert) AS elder_deserts,
       coalesce(sum(d.children_0_5) FILTER (child_desert), 0)::BIGINT AS children_in_deserts,
       coalesce(sum(d.elders_60) FILTER (elder_desert), 0)::BIGINT AS elders_in_deserts,
       100 * elder_deserts / tracts AS pct_elder_deserts
FROM tract_care_deserts d LEFT JOIN census_areas ON area_key = municipality_key
GROUP BY municipality_key, name
