-- uses: answered_replies
SELECT endpoint, response_id, (game ->> 'appid')::BIGINT AS game_id, user_id, fetched_at,
       coalesce(game ->> 'name', 'N/A') AS name,
       coalesce((game ->> 'playtime_2weeks')::BIGINT, 0) AS playtime_2weeks,
       coalesce((game ->> 'playtime_forever')::BIGINT, 0) AS playtime_forever,
       'https://media.example.com/apps/' || (game ->> 'appid') || '/'
           || coalesce(game ->> 'img_icon_url', 'None') || '.jpg' AS icon_url
FROM (
    SELECT endpoint, response_id, user_id, fetched_at, unnest(games) AS game, unnest(range(len(games))) AS place
    FROM (SELECT *, json_extract(payload, '$.response.games[*]') AS games FROM answered_replies)
    WHERE endpoint IN ('owned', 'recent')
)
WHERE (game ->> 'appid') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, response_id, game_id ORDER BY place) = 1
