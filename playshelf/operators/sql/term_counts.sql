-- uses: plain_texts
WITH tokens AS (
    SELECT *, lead(token) OVER (PARTITION BY game_id, text_source ORDER BY place) AS next_token
    FROM (
        SELECT game_id, text_source, unnest(found) AS token, unnest(range(len(found))) AS place
        FROM (SELECT *, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS found FROM plain_texts)
    )
    WHERE token NOT IN (SELECT word FROM stop_words)
)
SELECT game_id, text_source, token AS term, 1 AS words, count(*) AS tf FROM tokens GROUP BY ALL
UNION ALL
SELECT game_id, text_source, token || ' ' || next_token, 2, count(*)
FROM tokens WHERE next_token IS NOT NULL GROUP BY ALL
