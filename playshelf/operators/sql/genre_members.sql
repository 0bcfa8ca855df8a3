-- uses: holdings
SELECT user_id, game_id, is_unfinished AS is_candidate, 'genre' AS text_source,
       unnest([
           {strategy: 'playtime', is_seed: playtime_place <= library_size // 10, low: 10, high: 80, min_k: 0},
           {strategy: 'completed', is_seed: is_completed, low: 5, high: 50, min_k: 0}
       ], recursive := true)
FROM holdings
