-- uses: genre_members AS members, recommend_by_playtime
SELECT * FROM recommend_by_playtime
