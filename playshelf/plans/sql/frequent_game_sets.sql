-- uses: baskets
WITH items AS (
    SELECT *, completers / total AS share FROM baskets, (SELECT count(DISTINCT user_id) AS total FROM baskets)
    WHERE completers >= 3
), game_sets AS (
    SELECT concat_ws(',', a.game_id, b.game_id) AS games, 2 AS size, a.total, a.share * b.share AS chance
    FROM items AS a JOIN items AS b USING (user_id)
    WHERE a.game_id < b.game_id
    UNION ALL
    SELECT concat_ws(',', a.game_id, b.game_id, c.game_id), 3, a.total, a.share * b.share * c.share
    FROM items AS a JOIN items AS b USING (user_id) JOIN items AS c USING (user_id)
    WHERE a.game_id < b.game_id AND b.game_id < c.game_id
)
SELECT games, size, count(*) AS users, count(*) / total / chance AS lift
FROM game_sets
GROUP BY games, size, total, chance
HAVING count(*) >= 3 AND 500 * count(*) >= total
