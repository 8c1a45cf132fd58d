-- uses: scenario_prices
WITH demand AS (
    SELECT *, m::INT AS month_number,
           least(1, greatest(0, m - 6) / (greatest(7, meses_estado_estable) - 6)) AS progress,
           15 + (greatest(15, hogares_zona * adopcion) - 15) * progress AS families,
           families * horas_semana_familia * 52 / 12 AS hours,
           greatest(6, ceil(families * horas_semana_familia / 30 - 1e-9))::BIGINT AS carers,
           greatest(1, ceil(families / 80 - 1e-9))::BIGINT AS social_workers
    FROM scenario_prices, range(1, 61) r(m)
), money AS (
    SELECT scenario_id, rate, month_number, families, hours, carers, social_workers,
           hours * (copayment + subsidio_hora) AS revenue,
           hours * cost AS variable_cost,
           48700 + 24300 * social_workers::DOUBLE AS fixed_cost,
           3500 * (greatest(0, carers - lag(carers, 1, 6) OVER (PARTITION BY scenario_id ORDER BY m)) + 0.03 * carers::DOUBLE)
               AS training_cost,
           revenue - variable_cost - fixed_cost - training_cost AS flow
    FROM demand
    UNION ALL
    SELECT scenario_id, rate, 0, 0, 0, 0, 0, 0, 0, 0, 0, -226000 FROM scenario_prices
)
SELECT * EXCLUDE (rate), sum(flow) OVER so_far AS cumulative,
       sum(flow / (1 + rate) ^ (month_number / 12)) OVER so_far AS discounted_cumulative
FROM money
WINDOW so_far AS (PARTITION BY scenario_id ORDER BY month_number)
