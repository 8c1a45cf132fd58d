-- uses: tract_support_access
SELECT tract_key, municipality_key, women_15_59, care_load,
       rank() OVER (ORDER BY women_15_59 DESC) AS national_place,
       rank() OVER (PARTITION BY state_key ORDER BY women_15_59 DESC) AS state_place,
       (sum(women_15_59) OVER (ORDER BY women_15_59 DESC, tract_key))::BIGINT AS cumulative_women,
       100 * cumulative_women / sum(women_15_59) OVER () AS cumulative_pct
FROM tract_support_access
WHERE unsupported
