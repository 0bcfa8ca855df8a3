-- uses: baskets
SELECT game_id, (row_number() OVER (PARTITION BY game_id ORDER BY similarity DESC, other_id))::INT AS rank,
       other_id, shared, similarity
FROM (
    SELECT one.game_id, other.game_id AS other_id, count(*) AS shared,
           floor(count(*) / sqrt(one.completers * other.completers) * 1e6 + 0.50000001) / 1e6 AS similarity
    FROM baskets AS one JOIN baskets AS other USING (user_id)
    WHERE one.game_id <> other.game_id
    GROUP BY one.game_id, other.game_id, one.completers, other.completers
    HAVING count(*) >= 2
)
QUALIFY rank <= 10
