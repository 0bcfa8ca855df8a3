-- uses: clean_descriptions
SELECT game_id, 'added' AS action, len(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}'))::INT AS tokens
FROM clean_descriptions
