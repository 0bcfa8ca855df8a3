-- uses: ingest_recent_games, ingest_owned_games
SELECT recent.response_id AS recent_response_id, reply.response_id AS owned_response_id, recent.game_id, recent.user_id,
       CASE WHEN game.game_id IS NULL THEN 'not_owned' ELSE 'playtime' END AS problem,
       recent.playtime_forever AS recent_minutes, game.playtime_forever AS owned_minutes
FROM ingest_recent_games AS recent
JOIN (SELECT DISTINCT response_id, user_id, fetched_at FROM ingest_owned_games) AS reply
    ON reply.user_id = recent.user_id AND epoch_us(reply.fetched_at) - epoch_us(recent.fetched_at) BETWEEN 0 AND 10e6
LEFT JOIN ingest_owned_games AS game ON game.response_id = reply.response_id AND game.game_id = recent.game_id
WHERE recent.playtime_forever IS DISTINCT FROM game.playtime_forever
