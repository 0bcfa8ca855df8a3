-- uses: backfill_details
SELECT game_id, count(*) AS entries, false AS is_new FROM dead_letters GROUP BY game_id
UNION ALL
SELECT game_id, 1, true FROM backfill_details WHERE outcome = 'dead'
