-- uses: build_library
SELECT user_id, game_id,
       CASE WHEN fresh.user_id IS NULL THEN 'left_only' WHEN kept.user_id IS NULL THEN 'right_only'
            ELSE 'both' END AS side,
       user_id IN (SELECT user_id FROM build_library) AS user_refreshed,
       kept.name AS name_existing, fresh.name AS name_new,
       kept.playtime_2weeks AS playtime_2weeks_existing, fresh.playtime_2weeks AS playtime_2weeks_new,
       kept.playtime_forever AS playtime_forever_existing, fresh.playtime_forever AS playtime_forever_new,
       kept.icon_url AS icon_url_existing, fresh.icon_url AS icon_url_new,
       kept.completed AS completed_existing, fresh.completed AS completed_new,
       kept.broken AS broken_existing, fresh.broken AS broken_new,
       kept.endless AS endless_existing, fresh.endless AS endless_new,
       kept.selected AS selected_existing, fresh.selected AS selected_new
FROM owned_games AS kept FULL JOIN build_library AS fresh USING (user_id, game_id)
