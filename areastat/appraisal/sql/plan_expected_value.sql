-- uses: scenario_staged_review
SELECT plan_id, count(*) AS scenario_count, coalesce(sum(probabilidad), 0) AS probability_total,
       CASE WHEN bool_and(probabilidad IS NOT NULL) THEN sum(probabilidad * npv) END AS expected_npv,
       CASE WHEN bool_and(probabilidad IS NOT NULL) THEN sum(probabilidad * npv_with_review) END
           AS expected_npv_with_review
FROM scenario_prices JOIN scenario_appraisal USING (scenario_id) JOIN scenario_staged_review USING (scenario_id)
GROUP BY plan_id
