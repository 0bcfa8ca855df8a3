-- Distinct replies of all endpoints. The payload is null unless the request succeeded with a JSON object.
SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS payload
FROM (
    SELECT DISTINCT 'owned' AS endpoint, * FROM owned_responses
    UNION ALL BY NAME SELECT DISTINCT 'recent' AS endpoint, * FROM recent_responses
    UNION ALL BY NAME SELECT DISTINCT 'details' AS endpoint, * FROM details_responses
    UNION ALL BY NAME SELECT DISTINCT 'player_count' AS endpoint, * FROM player_count_responses
)
