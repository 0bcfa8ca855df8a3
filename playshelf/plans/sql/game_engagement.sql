-- uses: holdings, catalog_games
SELECT game_id, catalog_games.name, count(*) AS owners,
       count(*) FILTER (playtime_forever > 0) AS players,
       count(*) FILTER (playtime_forever > 0 AND is_completed) AS finishers,
       sum(broken)::BIGINT AS marked_broken, sum(endless)::BIGINT AS marked_endless,
       finishers / nullif(players, 0) AS finish_rate,
       median(playtime_forever) FILTER (playtime_forever > 0) AS median_minutes
FROM holdings LEFT JOIN catalog_games USING (game_id)
GROUP BY game_id, catalog_games.name
