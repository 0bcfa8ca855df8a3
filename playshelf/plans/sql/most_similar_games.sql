-- uses: catalog_similarities
SELECT game_id, other_id, (row_number() OVER (PARTITION BY game_id ORDER BY similarity DESC, other_id))::INT AS rank,
       similarity
FROM catalog_similarities
WHERE similarity >= 0.5
QUALIFY rank <= 10
