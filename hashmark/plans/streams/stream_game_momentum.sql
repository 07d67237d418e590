SELECT game_id, offense, to_timestamp(slot * 600) AS window_start,
    to_timestamp(slot * 600 + 1800) AS window_end,
    count(*) AS play_count, sum(ppa) AS total_ppa, max(ppa) AS best_ppa
FROM (
    SELECT *, floor(epoch(wallclock) / 600) - unnest([0, 1, 2]) AS slot
    FROM plays
    WHERE wallclock IS NOT NULL AND offense IS NOT NULL AND NOT isnan(ppa)
)
GROUP BY ALL
