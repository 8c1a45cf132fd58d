-- uses: load_spread, load_histogram, support_gap_funnel
SELECT area_key, CASE length(area_key) WHEN 2 THEN 'state' ELSE 'municipality' END AS geo_level,
       tracts, p10, p50, p90, spread_ratio,
       (SELECT max(threshold) FROM load_histogram WHERE area_key = s.area_key) AS threshold,
       (SELECT list({'stage': stage, 'tracts': tracts, 'women': women} ORDER BY stage_order)
        FROM support_gap_funnel WHERE area_key = s.area_key) AS funnel,
       (SELECT min(bin_start) FROM load_histogram WHERE area_key = s.area_key) AS first_bin,
       (SELECT max(bin_start) FROM load_histogram WHERE area_key = s.area_key) AS last_bin,
       (SELECT list({'bin_start': bin_start, 'high_load_tracts': high_load_tracts, 'other_tracts': other_tracts}
                    ORDER BY bin_start)
        FROM load_histogram WHERE area_key = s.area_key AND high_load_tracts + other_tracts > 0) AS histogram,
       true AS exploratory
FROM load_spread s
