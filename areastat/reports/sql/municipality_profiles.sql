-- uses: municipality_findings, municipality_facility_mix, support_gap_funnel
SELECT municipality_key, name, care_load,
       (SELECT care_load FROM state_context WHERE state_key = m.state_key) AS state_care_load,
       (SELECT p50 FROM load_spread WHERE area_key = m.municipality_key) AS median_tract_load,
       (SELECT list({'indicator': indicator, 'place': place, 'out_of': out_of} ORDER BY indicator)
        FROM municipality_positions WHERE municipality_key = m.municipality_key) AS places,
       (SELECT list({'stage': stage, 'tracts': tracts, 'women': women} ORDER BY stage_order)
        FROM support_gap_funnel WHERE area_key = m.municipality_key) AS funnel,
       (SELECT coalesce(list({'facility_type': facility_type, 'public_count': public_count,
                              'private_count': private_count} ORDER BY list_order), [])
        FROM municipality_facility_mix WHERE municipality_key = m.municipality_key) AS facilities,
       (SELECT list(finding ORDER BY list_order)
        FROM municipality_findings WHERE municipality_key = m.municipality_key) AS findings
FROM municipality_summary m
