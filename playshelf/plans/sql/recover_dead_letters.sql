-- uses: store_pages
SELECT game_id, count(*) AS entries,
       (SELECT count(*) FROM owned_games WHERE game_id = letter.game_id) AS owners,
       CASE WHEN game_id IN (SELECT game_id FROM game_details) THEN 'cataloged'
            WHEN game_id IN (SELECT game_id FROM store_pages WHERE outcome = 'ok') THEN 'recoverable'
            ELSE 'dead' END AS verdict,
       (SELECT last(reason ORDER BY fetched_at, response_id) FROM store_pages
        WHERE game_id = letter.game_id AND outcome = 'rejected') AS last_reason
FROM dead_letters AS letter
GROUP BY game_id
