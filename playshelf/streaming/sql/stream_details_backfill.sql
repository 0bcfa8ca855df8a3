-- uses: backfill_details
SELECT game_id, outcome, replies, response_id, name, genre
FROM backfill_details
JOIN (SELECT game_id, count(DISTINCT response_id) AS replies FROM details_responses GROUP BY ALL) USING (game_id)
