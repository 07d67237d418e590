WITH moves AS (
    SELECT game_id,
        if(play_type IN ('Rush', 'Pass Reception', 'Sack'), yards_gained, 0) AS gain,
        lead(spot) OVER (PARTITION BY game_id, drive_number, offense ORDER BY play_id) - spot
            AS moved
    FROM ${snaps}
    WHERE COLUMNS(['drive_number', 'offense', 'away', 'yard_line']) IS NOT NULL
)
SELECT game_id,
    count(moved) FILTER (gain <> 0) AS compared,
    count(*) FILTER (gain <> 0 AND moved = gain) AS forward,
    count(*) FILTER (gain <> 0 AND moved = -gain) AS backward,
    backward > forward AS mirrored
FROM moves
GROUP BY game_id
