-- uses: catalog_games, game_genres, parse_release_dates
WITH cells AS (
    SELECT game_id, coalesce(label, 'ALL') AS genre, coalesce(released_in, -1)::INT AS release_year
    FROM (
        SELECT game_id, coalesce(genre, '(none)') AS label, coalesce(year(release_date), 0) AS released_in
        FROM parse_release_dates LEFT JOIN game_genres USING (game_id)
    )
    GROUP BY game_id, CUBE (label, released_in)
), ownership AS (
    SELECT game_id, count(*) AS owners, count(*) FILTER (playtime_forever = 0) AS unplayed FROM owned_games GROUP BY ALL
)
SELECT cells.genre, release_year, count(*) AS games, count(*) FILTER (is_free) AS free_games,
       coalesce(sum(owners), 0)::BIGINT AS holdings, coalesce(sum(unplayed), 0)::BIGINT AS never_played,
       avg(metacritic_score) AS mean_critic_score
FROM cells JOIN catalog_games USING (game_id) LEFT JOIN ownership USING (game_id)
GROUP BY ALL
