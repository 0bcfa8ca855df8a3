-- uses: scores, seed_similarities, vectors
WITH contributions AS (
    SELECT user_id, game_id, rank, term, floor(sum(weight * seed_weight) / k * 1e6 + 0.50000001) / 1e6 AS contribution
    FROM scores
    JOIN seed_similarities USING (user_id, strategy, game_id)
    JOIN vectors USING (user_id, strategy, game_id)
    JOIN (SELECT user_id, strategy, game_id AS seed_id, term, weight AS seed_weight FROM vectors)
        USING (user_id, strategy, seed_id, term)
    WHERE strategy = 'completed' AND rank <= 10 AND score > 0 AND place <= k
    GROUP BY user_id, game_id, rank, term, k
)
SELECT user_id, game_id,
       (row_number() OVER (PARTITION BY user_id, game_id ORDER BY contribution DESC, term))::INT AS term_rank,
       rank, term, contribution
FROM contributions
WHERE contribution > 0
QUALIFY term_rank <= 5
