-- uses: answered_replies
SELECT endpoint, make_timestamp(epoch_us(fetched_at))::DATE AS day, sum(copies)::BIGINT AS deliveries,
       count(*) AS replies,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status = 200 AND payload IS NULL) AS malformed,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3600e6) AS late
FROM answered_replies
JOIN (
    SELECT 'owned' AS endpoint, response_id, count(*) AS copies FROM owned_responses GROUP BY ALL
    UNION ALL SELECT 'recent', response_id, count(*) FROM recent_responses GROUP BY ALL
    UNION ALL SELECT 'details', response_id, count(*) FROM details_responses GROUP BY ALL
    UNION ALL SELECT 'player_count', response_id, count(*) FROM player_count_responses GROUP BY ALL
) USING (endpoint, response_id)
GROUP BY ALL
