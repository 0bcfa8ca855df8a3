-- uses: vectors
SELECT user_id, game_id, term, CASE WHEN is_seed THEN 'seed' ELSE 'candidate' END AS role, weight
FROM vectors
WHERE strategy = 'completed'
