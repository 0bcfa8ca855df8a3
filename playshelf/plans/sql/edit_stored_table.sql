WITH latest AS (
    SELECT * FROM cell_edits
    WHERE CASE
        WHEN column_name = 'genre' THEN new_value IS NOT NULL
        WHEN column_name IN ('is_free', 'windows', 'mac', 'linux') THEN coalesce(new_value IN ('true', 'false'), true)
        WHEN column_name = 'metacritic_score'
            THEN new_value IS NULL OR regexp_full_match(new_value, '[0-9]+') AND try_cast(new_value AS INT) IS NOT NULL
        ELSE column_name IN ('name', 'controller_support', 'released', 'metacritic_url', 'reviews', 'short_description',
            'about_the_game', 'detailed_description', 'header_image', 'capsule_image', 'capsule_imagev5', 'website') END
    QUALIFY row_number() OVER (PARTITION BY game_id, column_name ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT game_id,
       if(map_contains(cells, 'name'), cells['name'], name) AS name,
       coalesce(cells['genre'], genre) AS genre,
       if(map_contains(cells, 'is_free'), cells['is_free']::BOOLEAN, is_free) AS is_free,
       if(map_contains(cells, 'metacritic_score'), cells['metacritic_score']::INT, metacritic_score)
           AS metacritic_score,
       copies, coalesce(cardinality(cells), 0)::INT AS cells_set
FROM (SELECT game_id, name, genre, is_free, metacritic_score, count(*) AS copies FROM game_details GROUP BY ALL)
LEFT JOIN (
    SELECT game_id, map_from_entries(list({key: column_name, value: new_value})) AS cells FROM latest GROUP BY ALL
) USING (game_id)
