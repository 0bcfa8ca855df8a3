-- uses: holdings
WITH marks AS (
    SELECT game_id, count(*) FILTER (completed + broken + endless > 0) AS marked, sum(broken)::BIGINT AS as_broken,
           sum(endless)::BIGINT AS as_endless, count(*) FILTER (is_completed AND playtime_forever > 0) AS as_completed,
           median(playtime_forever) FILTER (is_completed AND playtime_forever > 0) AS typical_minutes
    FROM holdings GROUP BY game_id
)
SELECT user_id, game_id, name, playtime_forever,
       CASE WHEN as_broken >= 3 AND as_broken > marked / 2 THEN 'broken'
            WHEN as_endless >= 3 AND as_endless > marked / 2 THEN 'endless'
            WHEN as_completed >= 3 AND as_completed > marked / 2 AND playtime_forever >= typical_minutes
                THEN 'completed' END AS status,
       CASE status WHEN 'broken' THEN as_broken WHEN 'endless' THEN as_endless ELSE as_completed END AS supporters,
       typical_minutes
FROM holdings JOIN marks USING (game_id)
WHERE is_unfinished AND status IS NOT NULL
