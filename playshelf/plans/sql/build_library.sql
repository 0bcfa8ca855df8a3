-- uses: flagged_replies
SELECT user_id, * EXCLUDE (user_id, response_id, fetched_at)
FROM flagged_replies
QUALIFY rank() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, response_id DESC) = 1
