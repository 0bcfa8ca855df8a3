-- uses: catalog_games, description_terms
SELECT game_id, term, product / sqrt(sum(product ^ 2) OVER (PARTITION BY game_id)) AS weight
FROM (
    SELECT *, (SELECT count(*) FROM catalog_games) AS n, count(*) OVER (PARTITION BY term) AS df,
           tf * (ln((1 + (SELECT count(*) FROM catalog_games)) / (1 + df)) + 1) AS product
    FROM description_terms WHERE words = 1
)
WHERE df <= n / 2
