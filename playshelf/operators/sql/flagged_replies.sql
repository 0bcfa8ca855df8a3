-- uses: ingest_owned_games, list_flags
SELECT ingest_owned_games.*,
       coalesce('completed' IN lists, false)::INT AS completed, coalesce('broken' IN lists, false)::INT AS broken,
       coalesce('endless' IN lists, false)::INT AS endless, coalesce('selected' IN lists, false)::INT AS selected
FROM ingest_owned_games LEFT JOIN list_flags USING (user_id, game_id)
