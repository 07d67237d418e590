WITH careers AS (
    SELECT r.recruit_id, r.player_id, coalesce(r.position, 'unknown') AS position,
        CASE
            WHEN rating IS NULL OR isnan(rating) THEN 'unrated'
            WHEN rating >= 0.9 THEN 'top'
            WHEN rating >= 0.8 THEN 'middle'
            ELSE 'low'
        END AS tier,
        max(u.overall) AS peak, min(u.year - r.year) AS wait
    FROM player_recruiting r
    LEFT JOIN ${all_player_usage} u ON u.player_id = r.player_id AND u.year >= r.year
        AND u.exclude_garbage_time = 'false' AND u.overall IS NOT NULL
    GROUP BY ALL
)
SELECT position, tier, count(*) AS recruits, count(player_id) AS linked, count(peak) AS used,
    avg(peak) AS mean_peak_usage, avg(wait) AS mean_wait_years
FROM careers
GROUP BY ALL
