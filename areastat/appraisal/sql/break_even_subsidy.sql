-- uses: scenario_cash_flow
WITH ends AS (
    SELECT scenario_id,
           sum((flow + hours * (0 - subsidio_hora)) / (1 + rate) ^ (month_number / 12)) AS at_0,
           sum((flow + hours * (80 - subsidio_hora)) / (1 + rate) ^ (month_number / 12)) AS at_80
    FROM scenario_prices JOIN scenario_cash_flow USING (scenario_id)
    GROUP BY scenario_id
)
SELECT scenario_id, CASE WHEN at_0 >= 0 THEN 0 WHEN at_80 < 0 THEN 80 ELSE 80 * at_0 / (at_0 - at_80) END AS subsidy,
       CASE WHEN at_0 >= 0 THEN 'not_needed' WHEN at_80 < 0 THEN 'out_of_range' ELSE 'found' END AS outcome
FROM ends
