-- uses: answered_replies
SELECT game_id,
       max(response_id) FILTER (endpoint = 'details') AS details_response_id,
       max(response_id) FILTER (endpoint = 'player_count') AS count_response_id,
       max(json_extract_string(payload, '$."' || game_id || '".data.name')) FILTER (endpoint = 'details') AS name,
       max((payload ->> '$.response.player_count')::BIGINT) FILTER (endpoint = 'player_count') AS player_count
FROM (
    SELECT * FROM answered_replies WHERE endpoint IN ('details', 'player_count') AND payload IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint, game_id ORDER BY fetched_at DESC, response_id DESC) = 1
)
GROUP BY game_id
