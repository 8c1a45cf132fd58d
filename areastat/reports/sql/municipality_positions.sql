-- uses: municipality_summary
WITH figures AS (
    FROM (
        SELECT municipality_key, state_key, name,
               COLUMNS(['care_load', 'unsupported_women', 'unsupported_tracts', 'pct_unsupported',
                        'children_per_childcare', 'elders_per_facility', 'pct_public_childcare', 'pct_female_headed',
                        'pct_women_inactive', 'pct_60_plus', 'women_15_59'])::DOUBLE
        FROM municipality_summary
    ) UNPIVOT INCLUDE NULLS (value FOR indicator IN (COLUMNS(* EXCLUDE (municipality_key, state_key, name))))
)
SELECT own.municipality_key, own.indicator, own.value,
       CASE WHEN own.value IS NOT NULL THEN 1 + count(*) FILTER (peer.value > own.value) END::INT AS place,
       count(peer.value)::INT AS out_of,
       coalesce(list(peer.name ORDER BY peer.name)
                    FILTER (peer.value = own.value AND peer.municipality_key != own.municipality_key), []) AS tied_with,
       (place <= 2 OR place > out_of - 2) IS TRUE AS extreme,
       median(peer.value) AS state_median
FROM figures own JOIN figures peer USING (state_key, indicator)
GROUP BY own.municipality_key, own.indicator, own.value
