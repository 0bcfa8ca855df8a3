SELECT *, completed + broken + endless + selected = 0 AS is_unfinished,
       completed = 1 AND broken = 0 AND endless = 0 AS is_completed,
       row_number() OVER (PARTITION BY user_id ORDER BY playtime_forever DESC, game_id) AS playtime_place,
       count(*) OVER (PARTITION BY user_id) AS library_size
FROM owned_games
