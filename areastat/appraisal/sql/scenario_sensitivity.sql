-- uses: scenario_cash_flow
WITH changed AS (
    SELECT scenario_id, 'tasa_descuento_anual' AS assumption, setting, setting::DOUBLE AS rate,
           copayment + subsidio_hora - cost AS margin, horas_semana_familia
    FROM scenario_prices, unnest([0.08, 0.10, 0.12, 0.15]) s(setting)
    UNION ALL
    SELECT scenario_id, 'subsidio_hora', setting, rate, copayment + setting - cost, horas_semana_familia
    FROM scenario_prices, unnest([20, 30, 35, 40, 45, 50]) s(setting)
)
SELECT scenario_id, assumption, setting::DECIMAL(4, 2) AS setting,
       sum((hours * margin - fixed_cost - training_cost) / (1 + rate) ^ (month_number / 12)) - 226000 AS npv,
       margin <= 0 OR max(families) FILTER (month_number = 12)
           < max(fixed_cost) FILTER (month_number = 60) / margin / (horas_semana_familia * 52 / 12) / 2 AS closes
FROM changed JOIN scenario_cash_flow USING (scenario_id)
GROUP BY scenario_id, assumption, setting, margin, horas_semana_familia
