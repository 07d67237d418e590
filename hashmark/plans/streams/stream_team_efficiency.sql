SELECT year, offense AS team, count(*) AS play_count, avg(success) AS success_rate,
    avg(run_attempt) AS run_rate, avg(ppa) FILTER (success = 1) AS isoppp
FROM ${latest_prepared_plays}
GROUP BY ALL
