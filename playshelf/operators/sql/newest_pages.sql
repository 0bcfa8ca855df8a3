-- uses: store_pages, ingest_details
SELECT ingest_details.*
FROM ingest_details JOIN store_pages USING (response_id, game_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, response_id DESC) = 1
