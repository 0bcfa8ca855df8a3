-- uses: plain_texts
SELECT game_id, text FROM plain_texts WHERE text_source = 'detailed_description'
