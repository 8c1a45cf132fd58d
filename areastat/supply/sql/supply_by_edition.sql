-- uses: supply_history
SELECT area_key, series, edition, semester, sum(facilities)::BIGINT AS facilities
FROM supply_history, unnest([facility_type, 'total']) s(series)
GROUP BY ALL
