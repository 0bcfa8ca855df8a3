-- uses: answered_replies
SELECT *, CASE WHEN reason IS NULL THEN 'ok' WHEN reason = 'http' THEN 'retry' ELSE 'rejected' END AS outcome
FROM (
    SELECT response_id, game_id, fetched_at, json_extract(member, '$.data') AS page,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http'
                WHEN payload IS NULL THEN 'bad_json'
                WHEN coalesce(json_type(member), 'NULL') = 'NULL' THEN 'wrong_id'
                WHEN (member ->> '$.data.is_free') IS NULL THEN 'no_data'
                WHEN coalesce(list_count(member ->> '$.data.genres[*].description'), 0)
                     < json_array_length(member, '$.data.genres') THEN 'bad_genre' END AS reason
    FROM (SELECT *, json_extract(payload, '$."' || game_id || '"') AS member FROM answered_replies)
    WHERE endpoint = 'details'
)
