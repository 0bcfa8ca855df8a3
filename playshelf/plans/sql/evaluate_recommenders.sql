-- uses: members_with_hidden_seed AS members, scores, evaluated_settings
SELECT text_source, low AS min_df_pct, high AS max_df_pct,
       count(rank) AS users, count(*) FILTER (rank <= 10) AS hits, avg(1 / rank) AS mean_reciprocal_rank
FROM evaluated_settings
LEFT JOIN (SELECT * FROM scores JOIN members USING (user_id, strategy, game_id) WHERE is_hidden)
    USING (text_source, low, high)
GROUP BY ALL
