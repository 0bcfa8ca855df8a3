-- uses: listed_games
SELECT * EXCLUDE (endpoint) FROM listed_games WHERE endpoint = 'owned'
