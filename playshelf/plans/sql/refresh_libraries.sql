-- uses: build_library, store_pages
WITH library AS (
    SELECT *, true AS refreshed FROM build_library
    UNION ALL BY NAME
    SELECT *, false AS refreshed FROM owned_games WHERE user_id NOT IN (SELECT user_id FROM build_library)
), pages AS (
    SELECT * FROM store_pages ANTI JOIN dead_letters USING (game_id)
), checked AS (
    SELECT *,
           game_id IN (SELECT game_id FROM game_details UNION SELECT game_id FROM pages WHERE outcome = 'ok') AS known,
           game_id IN (SELECT game_id FROM dead_letters UNION SELECT game_id FROM pages WHERE outcome = 'rejected')
               AS lost
    FROM library
)
SELECT user_id, refreshed, count(*) AS games,
       count(*) FILTER (playtime_forever = 0) AS never_played,
       count(*) FILTER (completed + broken + endless + selected = 0) AS unfinished,
       count(*) FILTER (known) AS with_details,
       count(*) FILTER (NOT known AND lost) AS dead,
       count(*) FILTER (NOT known AND NOT lost) AS pending
FROM checked
GROUP BY ALL
