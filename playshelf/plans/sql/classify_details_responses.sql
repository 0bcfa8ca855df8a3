-- uses: store_pages
SELECT response_id, game_id, outcome, reason FROM store_pages
