-- uses: catalog_games
SELECT DISTINCT game_id, lower(trim(piece, ' ')) AS genre
FROM (SELECT game_id, unnest(string_split(genre, ',')) AS piece FROM catalog_games)
WHERE trim(piece, ' ') <> ''
