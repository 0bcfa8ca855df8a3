-- uses: catalog_weights
SELECT one.game_id, other.game_id AS other_id,
       floor(sum(one.weight * other.weight) * 1e6 + 0.50000001) / 1e6 AS similarity
FROM catalog_weights AS one JOIN catalog_weights AS other USING (term)
WHERE one.game_id <> other.game_id
GROUP BY ALL
