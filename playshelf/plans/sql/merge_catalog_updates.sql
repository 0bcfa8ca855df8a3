-- uses: catalog_games, newest_pages
WITH sides AS (
    SELECT *, false AS is_new FROM catalog_games
    UNION ALL BY NAME SELECT * EXCLUDE (response_id), true AS is_new FROM newest_pages
), cells AS (
    FROM (SELECT game_id, COLUMNS(* EXCLUDE (game_id, is_new))::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (game_id))))
), changes AS (
    SELECT game_id, string_agg(column_name, ',' ORDER BY column_name) AS changed_columns
    FROM (SELECT game_id, column_name FROM (SELECT DISTINCT * FROM cells) GROUP BY ALL HAVING count(*) > 1)
    GROUP BY game_id
)
SELECT game_id,
       CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER (PARTITION BY game_id) = 1 THEN 'inserted'
            WHEN changed_columns IS NULL THEN 'unchanged' ELSE 'updated' END AS action,
       coalesce(changed_columns, '') AS changed_columns, name, genre, metacritic_score
FROM sides LEFT JOIN changes USING (game_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY is_new DESC) = 1
