SELECT unnest(['json', 'parquet']) AS format, *
FROM (
    SELECT year, season_type, week,
        count(*) AS row_count,
        count(DISTINCT play_id) AS distinct_plays,
        coalesce(sum(yards_gained), 0)::BIGINT AS yards,
        coalesce(sum(length(play_text)), 0)::BIGINT AS text_chars,
        count(ppa) AS ppa_count,
        count(*) FILTER (clock IS NULL) AS null_clocks,
        max(fetched_at) AS last_fetched_at
    FROM ${plays_without_nan}
    GROUP BY ALL
)
