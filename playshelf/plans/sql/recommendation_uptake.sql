-- uses: members_of_all_recommenders AS members, scores, build_library
WITH observed AS (
    SELECT *, avg((gain > 0)::INT) OVER own AS play_rate, avg(done::INT) OVER own AS finish_rate
    FROM (
        SELECT user_id, game_id, greatest(fresh.playtime_forever - holdings.playtime_forever, 0) AS gain,
               fresh.completed = 1 AND fresh.broken = 0 AND fresh.endless = 0 AS done
        FROM holdings JOIN build_library AS fresh USING (user_id, game_id) WHERE is_unfinished
    )
    WINDOW own AS (PARTITION BY user_id)
), offered AS (
    SELECT strategy AS recommender, observed.* FROM scores JOIN observed USING (user_id, game_id)
    WHERE rank <= 10 AND score > 0
)
SELECT recommender, count(DISTINCT user_id) AS users, count(user_id) AS offers, count(*) FILTER (gain > 0) AS played,
       count(*) FILTER (done) AS finished, coalesce(sum(gain), 0)::BIGINT AS minutes,
       coalesce(sum(play_rate), 0) AS expected_played, coalesce(sum(finish_rate), 0) AS expected_finished,
       played / nullif(expected_played, 0) AS play_lift, finished / nullif(expected_finished, 0) AS finish_lift
FROM unnest(['recommend_by_playtime', 'recommend_by_completed', 'recommend_by_recent',
             'recommend_genre_by_playtime', 'recommend_genre_by_completed']) AS everyone(recommender)
LEFT JOIN offered USING (recommender)
GROUP BY recommender
