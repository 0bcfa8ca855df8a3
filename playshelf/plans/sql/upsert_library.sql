-- uses: build_library, changed_cells
SELECT fresh.* REPLACE (coalesce(kept.icon_url, fresh.icon_url) AS icon_url),
       CASE WHEN kept.user_id IS NULL THEN 'inserted' WHEN changes.user_id IS NULL THEN 'unchanged'
            ELSE 'updated' END AS action
FROM build_library AS fresh
LEFT JOIN owned_games AS kept USING (user_id, game_id)
LEFT JOIN (SELECT DISTINCT user_id, game_id FROM changed_cells) AS changes USING (user_id, game_id)
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM owned_games ANTI JOIN build_library USING (user_id, game_id)
