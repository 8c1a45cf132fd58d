-- uses: scenario_cash_flow
WITH RECURSIVE flows AS (
    SELECT scenario_id, list(flow ORDER BY month_number) AS amounts,
           sign(sum(flow / 0.01 ^ month_number)) AS low_sign, sign(sum(flow / 2 ^ month_number)) AS high_sign
    FROM scenario_cash_flow
    GROUP BY scenario_id
), search(scenario_id, halvings, middle) AS (
    SELECT scenario_id, 1, (1 - 0.99::DOUBLE) / 2 FROM flows WHERE low_sign != high_sign
    UNION ALL
    SELECT scenario_id, halvings + 1,
           middle + 1.99 / 2 ^ (halvings + 1) * low_sign
                    * sign(list_sum(list_transform(amounts, lambda amount, n: amount / (1 + middle) ^ (n - 1))))
    FROM search JOIN flows USING (scenario_id)
    WHERE halvings < 55
)
SELECT scenario_id, middle AS monthly_irr, 100 * ((1 + middle) ^ 12 - 1) AS annual_irr_pct
FROM flows LEFT JOIN (FROM search WHERE halvings = 55) USING (scenario_id)
