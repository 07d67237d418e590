WITH drives AS (
    SELECT game_id, drive_number, arg_min(s, play_id) AS a, arg_max(s, play_id) AS z,
        count(*) AS snap_count,
        sum(yards_gained) FILTER (play_type IN (
            'Rush', 'Pass Reception', 'Sack', 'Passing Touchdown', 'Rushing Touchdown'
        )) AS gained
    FROM ${snaps} s
    WHERE drive_number IS NOT NULL
    GROUP BY ALL
)
SELECT game_id, drive_number, a.offense AS offense, a.period AS start_period, a.spot AS start_yard,
    snap_count, coalesce(gained, 0)::BIGINT AS yards,
    CASE
        WHEN z.play_type IN ('Passing Touchdown', 'Rushing Touchdown') THEN 'touchdown'
        WHEN z.play_type = 'Field Goal Good' THEN 'field_goal'
        WHEN z.play_type = 'Field Goal Missed' THEN 'missed_field_goal'
        WHEN z.play_type = 'Punt' THEN 'punt'
        WHEN z.play_type = 'Safety' THEN 'safety'
        WHEN z.play_type LIKE '%Interception%' THEN 'turnover'
        WHEN z.play_type IN ('Fumble Recovery (Opponent)', 'Fumble Return Touchdown')
            THEN 'turnover'
        WHEN z.down >= 4 AND z.yards_gained < z.distance THEN 'downs'
        ELSE 'other'
    END AS result
FROM drives
