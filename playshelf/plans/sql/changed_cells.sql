-- uses: diff_snapshots
SELECT * FROM (
    SELECT user_id, game_id,
           unnest(['name', 'playtime_2weeks', 'playtime_forever', 'completed', 'broken', 'endless', 'selected'])
               AS column_name,
           unnest([name_existing] || [playtime_2weeks_existing, playtime_forever_existing, completed_existing,
                                      broken_existing, endless_existing, selected_existing]::VARCHAR[]) AS old_value,
           unnest([name_new] || [playtime_2weeks_new, playtime_forever_new, completed_new,
                                 broken_new, endless_new, selected_new]::VARCHAR[]) AS new_value
    FROM diff_snapshots WHERE side = 'both'
)
WHERE old_value IS DISTINCT FROM new_value
