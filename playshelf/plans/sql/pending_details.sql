-- uses: missing_details
SELECT game_id, owners FROM missing_details WHERE NOT given_up
