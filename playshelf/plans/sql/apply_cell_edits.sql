WITH latest AS (
    SELECT * FROM cell_edits
    WHERE column_name = 'name'
       OR (column_name IN ('playtime_2weeks', 'playtime_forever') AND regexp_full_match(new_value, '[0-9]{1,18}'))
       OR (column_name IN ('completed', 'broken', 'endless', 'selected') AND new_value IN ('0', '1'))
    QUALIFY row_number() OVER (PARTITION BY user_id, game_id, column_name ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT owned_games.* REPLACE (
           CASE WHEN map_contains(cells, 'name') THEN cells['name'] ELSE name END AS name,
           coalesce(cells['playtime_2weeks']::BIGINT, playtime_2weeks) AS playtime_2weeks,
           coalesce(cells['playtime_forever']::BIGINT, playtime_forever) AS playtime_forever,
           coalesce(cells['completed']::INT, completed) AS completed,
           coalesce(cells['broken']::INT, broken) AS broken,
           coalesce(cells['endless']::INT, endless) AS endless,
           coalesce(cells['selected']::INT, selected) AS selected),
       coalesce(cardinality(cells), 0)::INT AS cells_set
FROM owned_games
LEFT JOIN (
    SELECT user_id, game_id, map_from_entries(list({key: column_name, value: new_value})) AS cells
    FROM latest GROUP BY ALL
) USING (user_id, game_id)
