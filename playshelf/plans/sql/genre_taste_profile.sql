-- uses: holdings, game_genres
SELECT user_id, coalesce(genre, '(none)') AS genre, count(*) AS games,
       count(*) FILTER (playtime_forever = 0) AS never_played, count(*) FILTER (is_completed) AS completed,
       sum(playtime_forever)::BIGINT AS minutes, sum(playtime_forever) / nullif(max(all_minutes), 0) AS minutes_share
FROM (SELECT *, sum(playtime_forever) OVER (PARTITION BY user_id) AS all_minutes FROM holdings)
LEFT JOIN game_genres USING (game_id)
GROUP BY ALL
