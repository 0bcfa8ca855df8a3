-- uses: counted_members
SELECT user_id, strategy, game_id, playtime_forever, seeds FROM counted_members WHERE is_seed
