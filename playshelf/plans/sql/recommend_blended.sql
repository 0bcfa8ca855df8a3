-- uses: scores
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY points DESC, game_id))::INT AS rank,
       game_id, points, strategies
FROM (
    SELECT user_id, game_id, sum(11 - rank)::BIGINT AS points, string_agg(strategy, ',' ORDER BY strategy) AS strategies
    FROM scores WHERE rank <= 10 AND score > 0 GROUP BY ALL
)
QUALIFY rank <= 10
