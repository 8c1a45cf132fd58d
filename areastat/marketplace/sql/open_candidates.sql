-- uses: scored_pairs
SELECT * FROM scored_pairs
WHERE is_open AND score IS NOT NULL
  AND NOT EXISTS (FROM match_decisions WHERE solicitud_id = request_id AND servicio_id = service_id)
