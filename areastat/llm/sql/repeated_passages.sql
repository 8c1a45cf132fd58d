-- uses: document_words
WITH placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER fifty AS passage FROM placed
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER fifty = 50
), repeats AS (
    SELECT doc_id, place, true AS repeated FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id
), judged AS (
    SELECT doc_id, place, word, count(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
    FROM placed LEFT JOIN repeats USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
