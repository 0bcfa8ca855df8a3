-- uses: answered_replies, ingest_recent_games
SELECT user_id, game_id, name, playtime_2weeks, playtime_forever, fetched_at
FROM ingest_recent_games
WHERE response_id IN (
    SELECT response_id FROM answered_replies WHERE endpoint = 'recent' AND payload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
