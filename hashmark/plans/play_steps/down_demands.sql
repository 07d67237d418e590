SELECT play_id, fetched_at, ${down_kind} AS down_kind,
    CASE WHEN down = 1 THEN 0.5 WHEN down = 2 THEN 0.7 WHEN down >= 3 THEN 1 END::DOUBLE
        AS needed_share
FROM plays
