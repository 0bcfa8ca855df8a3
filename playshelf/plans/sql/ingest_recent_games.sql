-- uses: listed_games
SELECT * EXCLUDE (endpoint, icon_url) FROM listed_games WHERE endpoint = 'recent'
