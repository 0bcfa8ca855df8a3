-- uses: baskets, co_completed_games
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, game_id))::INT AS rank, game_id, score,
       votes
FROM (
    SELECT user_id, other_id AS game_id, round(sum(similarity), 6) AS score, count(*) AS votes
    FROM baskets JOIN co_completed_games USING (game_id)
    GROUP BY user_id, other_id
) ANTI JOIN owned_games USING (user_id, game_id)
QUALIFY rank <= 10
