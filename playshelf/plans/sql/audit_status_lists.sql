-- uses: read_status_lists
SELECT user_id, status, game_id, lines, lines > 1 AS repeated, owned_games.user_id IS NULL AS not_owned,
       count(*) OVER (PARTITION BY user_id, game_id) > 1 AS on_other_list,
       CASE status WHEN 'completed' THEN completed WHEN 'broken' THEN broken WHEN 'endless' THEN endless
                   ELSE selected END IS NOT DISTINCT FROM 0 AS flag_missing
FROM (SELECT user_id, status, game_id, count(*) AS lines FROM read_status_lists WHERE valid GROUP BY ALL)
LEFT JOIN owned_games USING (user_id, game_id)
QUALIFY repeated OR not_owned OR on_other_list OR flag_missing
