SELECT rule, checked, violations
FROM (
    SELECT count(*) AS checked,
           count(*) FILTER (name IS NULL OR name = 'N/A' OR trim(name, ' ') = '') AS name_missing,
           count(*) FILTER (least(playtime_2weeks, playtime_forever) < 0) AS negative_playtime,
           count(*) FILTER (playtime_2weeks > playtime_forever) AS recent_above_total,
           count(*) FILTER (completed = 1 AND playtime_forever = 0) AS completed_unplayed,
           count(*) FILTER (completed + broken + endless + selected >= 2) AS several_flags,
           count(*) FILTER (icon_url LIKE '%/.jpg' OR icon_url LIKE '%/None.jpg') AS icon_without_hash,
           count(*) FILTER (game_id NOT IN (SELECT game_id FROM game_details)) AS no_details
    FROM owned_games
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (checked))))
UNION ALL
SELECT rule, checked, violations
FROM (
    SELECT count(*) AS checked,
           count(*) FILTER (copies > 1) AS repeated_game,
           count(*) FILTER (coalesce(detailed_description, '') = '') AS no_description,
           count(*) FILTER (genre = '') AS no_genre,
           count(*) FILTER (game_id IN (SELECT game_id FROM dead_letters)) AS also_dead_letter
    FROM (SELECT game_id, detailed_description, genre, count(*) AS copies FROM game_details GROUP BY ALL)
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (checked))))
