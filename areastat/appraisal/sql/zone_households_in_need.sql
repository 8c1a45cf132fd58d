-- uses: tract_support_access, household_composition
SELECT municipality_key, count(*) AS tracts, sum(women_15_59)::BIGINT AS women, sum(dependants)::BIGINT AS dependants,
       persons_per_household, round_even(sum(dependants) / persons_per_household, 0)::BIGINT AS households_in_need
FROM tract_support_access,
     (SELECT sum(in_need * weight) / sum(weight) AS persons_per_household FROM household_composition WHERE in_need > 0)
WHERE unsupported
GROUP BY municipality_key, persons_per_household
