-- uses: holdings, parse_release_dates
WITH dated AS (
    SELECT * FROM holdings JOIN parse_release_dates USING (game_id) WHERE is_unfinished AND release_date IS NOT NULL
)
SELECT user_id, 'retro' AS strategy,
       (row_number() OVER (PARTITION BY user_id ORDER BY release_date, game_id))::INT AS rank,
       game_id, release_date
FROM dated QUALIFY rank <= 10
UNION ALL
SELECT user_id, 'new_release',
       (row_number() OVER (PARTITION BY user_id ORDER BY release_date DESC, game_id))::INT AS rank,
       game_id, release_date
FROM dated QUALIFY rank <= 10
