-- uses: counted_members, term_counts
SELECT user_id, strategy, term, count(*) AS df, ln((1 + seeds) / (1 + count(*))) + 1 AS idf
FROM counted_members JOIN term_counts USING (game_id, text_source)
WHERE is_seed
GROUP BY user_id, strategy, term, seeds, low, high
HAVING 100 * count(*) BETWEEN low * seeds AND high * seeds
