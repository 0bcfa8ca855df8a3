SELECT completed, broken, endless, selected, count(*) AS holdings,
       count(DISTINCT user_id) AS users, count(DISTINCT game_id) AS games, sum(playtime_forever)::BIGINT AS minutes,
       count(*) FILTER (game_id IN (SELECT game_id FROM game_details)) AS with_details
FROM owned_games
GROUP BY ALL
