-- uses: holdings, evaluated_settings
SELECT user_id, game_id, text_source || low AS strategy, text_source, low, high, 0 AS min_k,
       game_id = hidden_id AS is_hidden,
       is_completed AND game_id <> hidden_id AS is_seed,
       is_unfinished OR game_id = hidden_id AS is_candidate
FROM holdings
JOIN (SELECT user_id, max(game_id) AS hidden_id FROM holdings WHERE is_completed GROUP BY ALL HAVING count(*) >= 11)
    USING (user_id), evaluated_settings
