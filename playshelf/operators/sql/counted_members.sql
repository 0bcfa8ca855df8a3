-- uses: members
SELECT *, count(*) FILTER (is_seed) OVER (PARTITION BY user_id, strategy) AS seeds FROM members
