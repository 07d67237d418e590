SELECT *
FROM ${latest_plays}
JOIN (
    SELECT play_id, count(DISTINCT fetched_at) AS versions, count(*) AS deliveries
    FROM plays
    GROUP BY ALL
) USING (play_id)
