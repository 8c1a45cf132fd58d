-- uses: municipality_summary, facility_map_layer, supply_history, time_use_activity_table, time_use_gender_gap
-- uses: double_workday, women_care_by_group, carer_survey_themes
WITH controls(layer, control, total) AS (
    SELECT 'raw', 'establishments', count(*) FROM establishments
    UNION ALL SELECT 'raw', 'census', count(*) FROM census
    UNION ALL SELECT 'raw', 'time_use', count(*) FROM time_use
    UNION ALL SELECT 'raw', 'carer_survey', count(*) FROM carer_survey
    UNION ALL SELECT 'curated', 'care_facilities', count(*) FROM care_facilities
    UNION ALL SELECT 'curated', 'census_areas', count(*) FROM census_areas
    UNION ALL SELECT 'indicator', 'tract_support_access', count(*) FROM tract_support_access
    UNION ALL SELECT 'indicator', 'municipality_summary', count(*) FROM municipality_summary
    UNION ALL SELECT 'indicator', 'facility_map_layer', count(*) FROM facility_map_layer
    UNION ALL SELECT 'indicator', 'supply_history', count(*) FROM supply_history
    UNION ALL SELECT 'indicator', 'time_use_activity_table', count(*) FROM time_use_activity_table
    UNION ALL SELECT 'indicator', 'time_use_gender_gap', count(*) FROM time_use_gender_gap
    UNION ALL SELECT 'indicator', 'double_workday', count(*) FROM double_workday
    UNION ALL SELECT 'indicator', 'women_care_by_group', count(*) FROM women_care_by_group
    UNION ALL SELECT 'indicator', 'carer_survey_themes', count(*) FROM carer_survey_themes
), report(layer, control, expected, obtained) AS (
    SELECT layer, control, total, total FROM controls
    UNION ALL
    SELECT 'check', 'unsupported_tracts', (SELECT count(*) FROM tract_support_access WHERE unsupported),
           (SELECT coalesce(sum(unsupported_tracts), 0)::BIGINT FROM municipality_summary)
    UNION ALL
    SELECT 'check', 'latest_supply', (SELECT count(*) FROM care_facilities WHERE is_support),
           (SELECT coalesce(sum(facilities), 0)::BIGINT FROM supply_history
            WHERE length(area_key) = 2 AND edition = (SELECT max(edicion) FROM establishments))
)
SELECT *, expected = obtained AS ok FROM report
