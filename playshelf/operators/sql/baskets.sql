-- uses: holdings
SELECT user_id, game_id, count(*) OVER (PARTITION BY game_id) AS completers FROM holdings WHERE is_completed
