-- uses: answered_replies
SELECT response_id, game_id, fetched_at, (payload ->> '$.response.player_count')::BIGINT AS player_count
FROM answered_replies
WHERE endpoint = 'player_count' AND player_count IS NOT NULL
