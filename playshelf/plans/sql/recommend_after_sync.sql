-- uses: members_around_sync AS members, scores
WITH affected AS (
    SELECT user_id FROM members WHERE is_seed OR is_candidate GROUP BY user_id, game_id, is_seed HAVING count(*) = 1
), lists AS (
    SELECT user_id, game_id,
           max(rank) FILTER (strategy = 'old') AS old_rank, max(rank) FILTER (strategy = 'new') AS new_rank,
           max(score) FILTER (strategy = 'old') AS old_score, max(score) FILTER (strategy = 'new') AS new_score
    FROM scores SEMI JOIN affected USING (user_id)
    WHERE rank <= 10
    GROUP BY ALL
)
SELECT *, CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
               WHEN old_rank <> new_rank THEN 'moved' ELSE 'same' END AS movement
FROM lists
