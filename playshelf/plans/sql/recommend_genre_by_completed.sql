-- uses: genre_members AS members, recommend_by_completed
SELECT * FROM recommend_by_completed
