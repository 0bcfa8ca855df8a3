-- uses: catalog_games
WITH forms AS (
    SELECT * FROM (VALUES
        ('[0-9]{1,2} [A-Za-z]{3}, [0-9]{4}', 'day'), ('[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}', 'day'),
        ('[A-Za-z]{3} [0-9]{4}', 'month'), ('[0-9]{4}', 'year')) AS forms (pattern, grain)
), dates AS (
    SELECT game_id, grain,
           try_strptime(trim(released, ' '), ['%d %b, %Y', '%b %d, %Y', '%b %Y', '%Y'])::DATE AS release_date
    FROM catalog_games JOIN forms ON regexp_full_match(trim(released, ' '), pattern)
    WHERE release_date >= DATE '1900-01-01'
)
SELECT game_id, released, release_date, coalesce(grain, 'unknown') AS grain
FROM catalog_games LEFT JOIN dates USING (game_id)
