SELECT 'owned_games' AS table_name, 'user_id' AS clustered_by, count(*) AS copied_rows FROM owned_games
UNION ALL SELECT 'owned_responses', 'user_id', count(*) FROM owned_responses
UNION ALL SELECT 'status_files', 'user_id', count(*) FROM status_files
UNION ALL SELECT 'game_details', 'game_id', count(*) FROM game_details
UNION ALL SELECT 'details_responses', 'game_id', count(*) FROM details_responses
