-- uses: seed_games, description_terms
WITH counts AS (
    SELECT user_id, strategy, term, sum(tf) AS n
    FROM seed_games JOIN description_terms USING (game_id)
    WHERE words = 1 AND NOT regexp_full_match(term, '[0-9]+')
    GROUP BY ALL
), folded AS (
    SELECT this.user_id, this.strategy, coalesce(singular.term, this.term) AS word, sum(this.n)::BIGINT AS occurrences
    FROM counts AS this
    LEFT JOIN (SELECT * FROM counts WHERE term NOT LIKE '%s') AS singular
        ON singular.user_id = this.user_id AND singular.strategy = this.strategy AND singular.term || 's' = this.term
    GROUP BY ALL
)
SELECT user_id, strategy,
       (row_number() OVER (PARTITION BY user_id, strategy ORDER BY occurrences DESC, word))::INT AS rank,
       word, occurrences, occurrences / max(occurrences) OVER (PARTITION BY user_id, strategy) AS weight
FROM folded
QUALIFY rank <= 200
