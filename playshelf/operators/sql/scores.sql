-- uses: counted_members, seed_similarities
SELECT *, (row_number() OVER (PARTITION BY user_id, strategy ORDER BY score DESC NULLS LAST, game_id))::INT AS rank
FROM (
    SELECT user_id, strategy, game_id, k,
           count(*) FILTER (place <= k AND similarity > 0) AS matched,
           CASE WHEN k > 0 THEN sum(similarity) FILTER (place <= k) / (k * 1e6) WHEN min_k > 0 THEN 0 END AS score,
           coalesce(string_agg(seed_id, ',' ORDER BY place) FILTER (place <= least(k, 5)), '') AS similar_to
    FROM (
        SELECT *, least(seeds - is_seed::INT, greatest(min_k, (seeds - is_seed::INT) // 10)) AS k
        FROM counted_members WHERE is_candidate AND (seeds > 0 OR strategy <> 'recent')
    )
    LEFT JOIN seed_similarities USING (user_id, strategy, game_id)
    GROUP BY user_id, strategy, game_id, k, min_k
)
