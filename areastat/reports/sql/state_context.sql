-- uses: municipality_summary, area_care_load, care_facilities
SELECT state_key, count(*) AS municipalities,
       coalesce(sum(women_15_59), 0)::BIGINT AS women_15_59,
       sum(unsupported_women)::BIGINT AS unsupported_women,
       sum(unsupported_tracts)::BIGINT AS unsupported_tracts,
       (SELECT care_load FROM area_care_load WHERE area_key = m.state_key) AS care_load,
       (SELECT 100 * avg((sector = 'public')::INT) FROM care_facilities
        WHERE state_key = m.state_key AND facility_type = 'childcare') AS pct_public_childcare,
       median(m.care_load::DOUBLE) AS median_load,
       median(children_per_childcare::DOUBLE) AS median_children_per_childcare,
       median(elders_per_facility::DOUBLE) AS median_elders_per_facility,
       first(municipality_key ORDER BY m.unsupported_women DESC, municipality_key) AS focus_municipality
FROM municipality_summary m
GROUP BY state_key
