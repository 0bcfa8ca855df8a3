-- uses: ingest_owned_games
SELECT game_id, make_timestamp(epoch_us(fetched_at))::DATE AS day, sum(gain)::BIGINT AS minutes,
       count(DISTINCT user_id) AS players
FROM (
    SELECT *, playtime_forever - max(playtime_forever) OVER (
        PARTITION BY user_id, game_id ORDER BY fetched_at, response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gain
    FROM ingest_owned_games
)
WHERE gain > 0
GROUP BY ALL
