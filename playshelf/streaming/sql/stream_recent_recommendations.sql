-- uses: members_from_recent_replies AS members, scores
SELECT user_id, rank, game_id, similar_to, score FROM scores WHERE rank <= 10
