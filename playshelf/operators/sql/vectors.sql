-- uses: members, term_counts, models
SELECT user_id, strategy, game_id, term, is_seed, is_candidate,
       tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY user_id, strategy, game_id)) AS weight
FROM members JOIN term_counts USING (game_id, text_source) JOIN models USING (user_id, strategy, term)
WHERE is_seed OR is_candidate
