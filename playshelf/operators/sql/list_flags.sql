-- uses: read_status_lists
SELECT user_id, game_id, list(DISTINCT status) AS lists FROM read_status_lists WHERE valid GROUP BY ALL
