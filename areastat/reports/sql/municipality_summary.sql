-- uses: municipality_supply_demand, tract_support_access, area_care_load
WITH loads AS (
    SELECT area_key AS municipality_key, women_15_59,
           TRY_CAST(round_even(round(10 * care_load, 8), 0) / 10 AS DECIMAL(5, 1)) AS care_load,
           TRY_CAST(round_even(round(10 * pct_female_headed, 8), 0) / 10 AS DECIMAL(5, 1)) AS pct_female_headed,
           TRY_CAST(round_even(round(10 * pct_women_inactive, 8), 0) / 10 AS DECIMAL(5, 1)) AS pct_women_inactive
    FROM area_care_load
    WHERE geo_level = 'municipality'
), zones AS (
    SELECT municipality_key, count(*) AS tracts, count(*) FILTER (high_load) AS high_load_tracts,
           count(*) FILTER (unsupported) AS unsupported_tracts,
           coalesce(sum(women_15_59) FILTER (unsupported), 0)::BIGINT AS unsupported_women
    FROM tract_support_access
    GROUP BY municipality_key
)
SELECT municipality_key, municipality_key[:2] AS state_key, name, population, women_15_59,
       TRY_CAST(round_even(round(10 * pct_60_plus, 8), 0) / 10 AS DECIMAL(5, 1)) AS pct_60_plus,
       care_load,
       CASE WHEN care_load IS NOT NULL THEN (
           SELECT 1 + count(*) FROM loads peer
           WHERE peer.municipality_key[:2] = l.municipality_key[:2] AND peer.care_load > l.care_load
       )::INT END AS load_rank,
       pct_female_headed, pct_women_inactive, tracts, high_load_tracts, unsupported_tracts, unsupported_women,
       (round_even(1000 * unsupported_tracts / nullif(high_load_tracts, 0), 0) / 10)::DECIMAL(5, 1) AS pct_unsupported,
       childcare, elder_care,
       TRY_CAST(round_even(children_per_childcare, 0) AS DECIMAL(10, 1)) AS children_per_childcare,
       TRY_CAST(round_even(elders_per_facility, 0) AS DECIMAL(10, 1)) AS elders_per_facility,
       round_even(pct_public_childcare, 0)::DECIMAL(5, 1) AS pct_public_childcare
FROM municipality_supply_demand JOIN zones USING (municipality_key) JOIN loads l USING (municipality_key)
