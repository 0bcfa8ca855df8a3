-- uses: term_counts
SELECT game_id, term, words, tf FROM term_counts WHERE text_source = 'detailed_description'
