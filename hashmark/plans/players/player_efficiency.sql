WITH credits AS (
    SELECT DISTINCT play_id, player_id,
        CASE stat_type_id WHEN 1 THEN 'rusher' WHEN 3 THEN 'receiver' ELSE 'passer' END AS role
    FROM play_stats
    WHERE player_id IS NOT NULL AND stat_type_id IN (1, 2, 3, 4, 5, 7)
), totals AS (
    SELECT year, player_id, role, count(*) AS play_count, avg(success) AS success_rate,
        sum(ppa) AS total_ppa, avg(ppa) AS mean_ppa, avg(ppa) FILTER (success = 1) AS isoppp
    FROM credits JOIN ${latest_prepared_plays} USING (play_id)
    GROUP BY ALL
)
SELECT *,
    (rank() OVER w + count(*) OVER w) / 2 / count(*) OVER (PARTITION BY year, role) AS ppa_rank
FROM totals
WINDOW w AS (PARTITION BY year, role ORDER BY round(mean_ppa, 12))
