-- uses: holdings
SELECT user_id, count(*) AS games, sum(playtime_forever)::BIGINT AS minutes,
       count(*) FILTER (playtime_forever = 0) AS never_played,
       count(*) FILTER (playtime_2weeks <> 0) AS recently_played,
       count(*) FILTER (is_unfinished) AS unfinished,
       count(*) FILTER (is_completed) AS completed,
       count(*) // 50 AS seed_quota,
       first(game_id ORDER BY playtime_forever, game_id) FILTER (is_unfinished) AS least_played_id
FROM holdings
GROUP BY user_id
