-- uses: scenario_cash_flow
WITH course AS (
    SELECT scenario_id, min(month_number) FILTER (cumulative >= 0) AS payback_month,
           min(month_number) FILTER (discounted_cumulative >= 0) AS discounted_payback_month,
           -min(cumulative) AS max_deficit
    FROM scenario_cash_flow
    GROUP BY scenario_id
)
SELECT scenario_id, z.discounted_cumulative AS npv, z.cumulative AS net_profit, payback_month, discounted_payback_month,
       max_deficit, z.families AS steady_families, z.hours AS steady_hours, z.carers AS steady_carers,
       copayment + subsidio_hora - cost AS margin,
       CASE WHEN margin > 0 THEN z.fixed_cost / margin END AS break_even_hours,
       break_even_hours / (horas_semana_familia * 52 / 12) AS break_even_families,
       226000::DOUBLE AS investment,
       3 * (a.fixed_cost + a.variable_cost) AS operating_capital,
       0.1 * (investment + operating_capital) AS contingency,
       investment + operating_capital + contingency AS capital_total
FROM scenario_prices
JOIN course USING (scenario_id)
JOIN scenario_cash_flow a USING (scenario_id)
JOIN scenario_cash_flow z USING (scenario_id)
WHERE a.month_number = 1 AND z.month_number = 60
