-- uses: ingest_player_counts
SELECT game_id, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS readings,
       min(player_count) AS low, max(player_count) AS peak, avg(player_count) AS mean_players,
       last(player_count ORDER BY fetched_at, response_id) AS last_players
FROM ingest_player_counts
GROUP BY ALL
