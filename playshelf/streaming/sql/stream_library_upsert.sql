-- uses: flagged_replies
WITH listed AS (
    SELECT user_id, * EXCLUDE (user_id, response_id, fetched_at) REPLACE (
        first_value(icon_url) OVER (PARTITION BY user_id, game_id ORDER BY fetched_at, response_id) AS icon_url)
    FROM flagged_replies
    QUALIFY row_number() OVER (PARTITION BY user_id, game_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT listed.* REPLACE (coalesce(owned_games.icon_url, listed.icon_url) AS icon_url)
FROM listed LEFT JOIN owned_games USING (user_id, game_id)
UNION ALL BY NAME
SELECT * FROM owned_games ANTI JOIN listed USING (user_id, game_id)
