-- uses: members AS description_members, genre_members
SELECT * REPLACE ('recommend_by_' || strategy AS strategy) FROM description_members
UNION ALL BY NAME
SELECT * REPLACE ('recommend_genre_by_' || strategy AS strategy) FROM genre_members
