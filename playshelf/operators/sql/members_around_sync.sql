-- uses: upsert_library
SELECT user_id, game_id, strategy, 'detailed_description' AS text_source, 5 AS low, 50 AS high, 0 AS min_k,
       completed = 1 AND broken = 0 AND endless = 0 AS is_seed,
       completed + broken + endless + selected = 0 AS is_candidate
FROM (SELECT 'old' AS strategy, * FROM owned_games UNION ALL BY NAME SELECT 'new' AS strategy, * FROM upsert_library)
