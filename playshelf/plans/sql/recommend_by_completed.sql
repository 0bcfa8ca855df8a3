-- uses: scores
SELECT user_id, rank, game_id, similar_to, score FROM scores WHERE strategy = 'completed' AND rank <= 10
