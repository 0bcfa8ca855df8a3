-- uses: store_pages
SELECT response_id, game_id,
       nullif(page ->> 'name', '') AS name,
       coalesce(array_to_string(page ->> '$.genres[*].description', ', '), '') AS genre,
       nullif(page ->> 'controller_support', '') AS controller_support,
       (page ->> 'is_free')::BOOLEAN AS is_free,
       nullif(page ->> '$.release_date.date', '') AS released,
       nullif((page ->> '$.platforms.windows')::BOOLEAN, false) AS windows,
       nullif((page ->> '$.platforms.mac')::BOOLEAN, false) AS mac,
       nullif((page ->> '$.platforms.linux')::BOOLEAN, false) AS linux,
       (page ->> '$.metacritic.score')::INT AS metacritic_score,
       page ->> '$.metacritic.url' AS metacritic_url,
       nullif(page ->> 'reviews', '') AS reviews,
       nullif(page ->> 'short_description', '') AS short_description,
       nullif(page ->> 'about_the_game', '') AS about_the_game,
       nullif(page ->> 'detailed_description', '') AS detailed_description,
       nullif(page ->> 'header_image', '') AS header_image,
       nullif(page ->> 'capsule_image', '') AS capsule_image,
       nullif(page ->> 'capsule_imagev5', '') AS capsule_imagev5,
       nullif(page ->> 'website', '') AS website
FROM store_pages
WHERE outcome = 'ok'
