-- uses: build_library
SELECT * FROM build_library ANTI JOIN owned_games USING (user_id, game_id)
