-- uses: description_terms
SELECT term AS word, count(*) AS games, sum(tf)::BIGINT AS occurrences,
       count(*) / (SELECT count(DISTINCT game_id) FROM description_terms) AS share
FROM description_terms
WHERE words = 1
GROUP BY term
HAVING 10 * count(*) >= (SELECT count(DISTINCT game_id) FROM description_terms)
