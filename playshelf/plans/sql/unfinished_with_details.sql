-- uses: holdings, catalog_games
SELECT user_id, game_id, holdings.name, playtime_forever, playtime_forever = 0 AS never_played,
       catalog_games.game_id IS NOT NULL AS has_details, catalog_games.name AS catalog_name,
       genre, is_free, released, metacritic_score, short_description
FROM holdings LEFT JOIN catalog_games USING (game_id)
WHERE is_unfinished
