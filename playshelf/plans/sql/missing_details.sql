SELECT game_id, count(*) AS owners, game_id IN (SELECT game_id FROM dead_letters) AS given_up
FROM owned_games ANTI JOIN game_details USING (game_id)
GROUP BY game_id
