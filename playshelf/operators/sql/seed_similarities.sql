-- uses: members, vectors
-- Every candidate with every other seed of its taste, in millionths, zeros included.
WITH cosines AS (
    SELECT user_id, strategy, candidate.game_id, seed.game_id AS seed_id,
           floor(sum(candidate.weight * seed.weight) * 1e6 + 0.50000001)::BIGINT AS similarity
    FROM vectors AS candidate JOIN vectors AS seed USING (user_id, strategy, term)
    WHERE candidate.is_candidate AND seed.is_seed
    GROUP BY ALL
), pairs AS (
    SELECT user_id, strategy, candidate.game_id, seed.game_id AS seed_id
    FROM members AS candidate JOIN members AS seed USING (user_id, strategy)
    WHERE candidate.is_candidate AND seed.is_seed AND candidate.game_id <> seed.game_id
)
SELECT user_id, strategy, game_id, seed_id, coalesce(similarity, 0) AS similarity,
       row_number() OVER (PARTITION BY user_id, strategy, game_id ORDER BY coalesce(similarity, 0) DESC, seed_id)
           AS place
FROM pairs LEFT JOIN cosines USING (user_id, strategy, game_id, seed_id)
