-- uses: tract_support_access
SELECT area_key, stage, stage_order, count(*) FILTER (reached) AS tracts,
       coalesce(sum(women_15_59) FILTER (reached), 0)::BIGINT AS women
FROM tract_support_access,
     unnest([state_key, municipality_key]) a(area_key),
     (VALUES ('analysed', 1, true), ('high_load', 2, high_load), ('no_childcare', 3, no_childcare),
             ('unsupported', 4, unsupported)) s(stage, stage_order, reached)
GROUP BY ALL
