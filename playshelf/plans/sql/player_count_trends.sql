-- uses: ingest_player_counts
SELECT *, avg(peak) OVER (
              PARTITION BY game_id ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
          ) AS baseline,
       peak / nullif(baseline, 0) AS trend,
       (row_number() OVER (PARTITION BY day ORDER BY peak DESC, game_id))::INT AS day_rank
FROM (
    SELECT game_id, make_timestamp(epoch_us(fetched_at))::DATE AS day,
           count(*) AS readings, max(player_count) AS peak, avg(player_count) AS mean_players
    FROM ingest_player_counts GROUP BY ALL
)
