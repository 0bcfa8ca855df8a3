-- uses: members, description_terms, models
SELECT *, CASE WHEN candidates = 0 THEN 'no_candidates'
               WHEN seeds < CASE strategy WHEN 'recent' THEN 1 ELSE 10 END THEN 'too_few_seeds'
               WHEN vocabulary = 0 THEN 'no_vocabulary' ELSE 'ready' END AS verdict
FROM (
    SELECT user_id, strategy,
           count(*) FILTER (is_seed) AS seeds, count(*) FILTER (is_seed AND has_text) AS seeds_with_text,
           count(*) FILTER (is_candidate) AS candidates,
           count(*) FILTER (is_candidate AND has_text) AS candidates_with_text,
           coalesce(max(terms), 0) AS vocabulary
    FROM (SELECT *, game_id IN (SELECT game_id FROM description_terms) AS has_text FROM members)
    LEFT JOIN (SELECT user_id, strategy, count(*) AS terms FROM models GROUP BY ALL) USING (user_id, strategy)
    GROUP BY ALL
)
