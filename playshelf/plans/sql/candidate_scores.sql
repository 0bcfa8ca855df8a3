-- uses: scores
SELECT user_id, game_id, k, matched, score, similar_to FROM scores WHERE strategy = 'completed'
