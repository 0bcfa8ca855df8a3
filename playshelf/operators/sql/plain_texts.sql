-- uses: catalog_games
-- Of the named entities, only the common ones are spelled out here.
WITH stripped AS (
    SELECT game_id, text_source, regexp_replace(coalesce(html, ''),
        '(?is)<!--.*?-->|<script[\s/>].*?</script\s*>|<style[\s/>].*?</style\s*>|<[/!?]?[a-z][^>]*>', ' ', 'g') AS text
    FROM (
        SELECT game_id, 'detailed_description' AS text_source, detailed_description AS html FROM catalog_games
        UNION ALL SELECT game_id, 'genre', genre FROM catalog_games
    )
), decoded AS (
    SELECT game_id, text_source, array_to_string([
        coalesce(
            MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': ' ', '&copy;': '©', '&reg;': '®',
                 '&trade;': '™', '&middot;': '·', '&ndash;': '–', '&mdash;': '—', '&eacute;': 'é'}[piece],
            chr(try_cast(regexp_extract(piece, '^&#([0-9]+);$', 1) AS INT)),
            chr(try_cast('0x' || nullif(regexp_extract(piece, '^&#[xX]([0-9A-Fa-f]+);$', 1), '') AS INT)),
            piece)
        FOR piece IN regexp_extract_all(text, '&#?\w+;|&|[^&]+')], '') AS text
    FROM stripped
)
SELECT game_id, text_source, trim(regexp_replace(coalesce(text, ''), '[\t-\r\x85\p{Z}]+', ' ', 'g'), ' ') AS text
FROM decoded
