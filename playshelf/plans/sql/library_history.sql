-- uses: ingest_owned_games
WITH timeline AS (
    SELECT *, row_number() OVER in_time AS place, lead(fetched_at) OVER in_time AS next_at,
           lead(response_id) OVER in_time AS next_id
    FROM (SELECT user_id, fetched_at, max(response_id) AS response_id FROM ingest_owned_games GROUP BY ALL)
    WINDOW in_time AS (PARTITION BY user_id ORDER BY fetched_at)
), runs AS (
    SELECT user_id, game_id, min(fetched_at) AS valid_from, last(next_at ORDER BY place) AS valid_to,
           name, playtime_forever, count(*) AS snapshots, last(next_id ORDER BY place) AS next_id
    FROM (
        SELECT *,
               place - row_number() OVER (PARTITION BY user_id, game_id, name, playtime_forever ORDER BY place) AS run
        FROM ingest_owned_games JOIN timeline USING (user_id, fetched_at, response_id)
    )
    GROUP BY user_id, game_id, name, playtime_forever, run
)
SELECT runs.* EXCLUDE (next_id),
       CASE WHEN later.game_id IS NOT NULL THEN 'changed' WHEN next_id IS NOT NULL THEN 'removed' END AS ended_by
FROM runs LEFT JOIN ingest_owned_games AS later ON later.response_id = next_id AND later.game_id = runs.game_id
