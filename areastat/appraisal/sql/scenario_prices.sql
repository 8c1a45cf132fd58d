-- The scenarios with their defaults filled in.
SELECT *, id AS scenario_id, coalesce(copago_hora, 60) AS copayment, 1.3 * coalesce(pago_cuidadora_hora, 55) + 3 AS cost,
       coalesce(tasa_descuento_anual, 0.10) AS rate
FROM scenarios
