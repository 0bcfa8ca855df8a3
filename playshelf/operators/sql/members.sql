-- uses: holdings
-- Each user's games under each strategy, with the strategy's settings.
SELECT user_id, game_id, playtime_forever, is_unfinished AS is_candidate, 'detailed_description' AS text_source,
       unnest([
           {strategy: 'playtime', is_seed: playtime_place <= library_size * 2 // 100, low: 10, high: 80, min_k: 0},
           {strategy: 'completed', is_seed: is_completed, low: 5, high: 50, min_k: 0},
           {strategy: 'recent', is_seed: playtime_2weeks <> 0, low: 5, high: 50, min_k: 1}
       ], recursive := true)
FROM holdings
