-- uses: pending_details, store_pages, newest_pages
SELECT game_id,
       CASE WHEN response_id IS NOT NULL THEN 'added'
            WHEN game_id IN (SELECT game_id FROM store_pages WHERE outcome = 'rejected') THEN 'dead'
            ELSE 'pending' END AS outcome,
       response_id, name, genre, is_free, detailed_description
FROM pending_details LEFT JOIN newest_pages USING (game_id)
