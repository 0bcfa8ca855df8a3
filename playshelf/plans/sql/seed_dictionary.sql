-- uses: description_terms, seed_games
SELECT (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS word_id, term AS word, count(*) AS games
FROM description_terms WHERE words = 1 AND game_id IN (SELECT game_id FROM seed_games) GROUP BY term
