-- uses: answered_replies
WITH failures AS (
    SELECT *, epoch_us(fetched_at)
              - epoch_us(lag(fetched_at) OVER (PARTITION BY endpoint, game_id ORDER BY fetched_at, response_id)) AS gap
    FROM answered_replies
    WHERE endpoint IN ('details', 'player_count') AND http_status IS DISTINCT FROM 200
)
SELECT endpoint, game_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       count(*) AS failures, count(*) FILTER (http_status = 429) AS throttled
FROM (
    SELECT *,
           count(*) FILTER (gap > 1800e6)
               OVER (PARTITION BY endpoint, game_id ORDER BY fetched_at, response_id) AS burst
    FROM failures
)
GROUP BY endpoint, game_id, burst
HAVING count(*) >= 2
