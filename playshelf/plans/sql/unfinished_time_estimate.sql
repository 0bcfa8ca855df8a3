-- uses: holdings
SELECT user_id, count(*) AS unfinished, count(typical) AS estimated,
       sum(greatest(typical - playtime_forever, 0)) FILTER (typical IS NOT NULL) AS minutes_left
FROM holdings
LEFT JOIN (
    SELECT game_id, median(playtime_forever) AS typical
    FROM holdings WHERE is_completed AND playtime_forever > 0 GROUP BY ALL
) USING (game_id)
WHERE is_unfinished
GROUP BY user_id
