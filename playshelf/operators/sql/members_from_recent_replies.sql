-- uses: holdings, recent_games_report
WITH seeds AS (SELECT user_id, game_id, true AS is_seed FROM recent_games_report WHERE playtime_2weeks <> 0)
SELECT user_id, game_id, 'recent' AS strategy, 'detailed_description' AS text_source, 5 AS low, 50 AS high, 1 AS min_k,
       coalesce(is_seed, false) AS is_seed, coalesce(is_unfinished, false) AS is_candidate
FROM seeds FULL JOIN holdings USING (user_id, game_id)
WHERE user_id IN (SELECT user_id FROM seeds)
