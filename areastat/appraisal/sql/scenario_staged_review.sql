-- uses: scenario_appraisal
SELECT scenario_id, families AS review_families, break_even_families / 2 AS required_families,
       required_families IS NULL OR families < required_families AS closes,
       CASE WHEN closes THEN discounted_cumulative - 2 * fixed_cost / (1 + rate) ^ (13 / 12) ELSE npv END
           AS npv_with_review,
       CASE WHEN closes THEN cumulative - 2 * fixed_cost ELSE net_profit END AS net_profit_with_review
FROM scenario_appraisal JOIN scenario_cash_flow USING (scenario_id) JOIN scenario_prices USING (scenario_id)
WHERE month_number = 12
