SELECT user_id, game_id, nullif(name, '') AS name, playtime_2weeks, playtime_forever, nullif(icon_url, '') AS icon_url
FROM owned_games
