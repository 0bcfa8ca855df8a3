-- uses: catalog_games, catalog_similarities
WITH RECURSIVE links AS (SELECT * FROM catalog_similarities WHERE similarity >= 0.8),
reachable AS (
    SELECT game_id, game_id AS relative_id FROM catalog_games
    UNION
    SELECT reachable.game_id, other_id FROM reachable JOIN links ON links.game_id = relative_id
)
SELECT game_id, min(relative_id) AS family_id, count(*) AS family_size FROM reachable GROUP BY game_id
