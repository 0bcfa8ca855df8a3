-- uses: seed_similarities
SELECT user_id, game_id, seed_id, similarity / 1e6 AS similarity, place::INT AS rank
FROM seed_similarities
WHERE strategy = 'recent' AND similarity > 0
