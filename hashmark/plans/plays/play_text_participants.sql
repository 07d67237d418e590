WITH split AS (
    SELECT play_id, yards_gained,
        regexp_extract(
            play_text,
            '(?s)^(.*?)( run for | rush for | pass complete to | pass incomplete'
                || '| pass intercepted by | sacked by )(.*?)(?:,| for |$)',
            ['actor', 'marker', 'other']
        ) AS parts,
        regexp_extract(
            play_text, ' for (?:(\d{1,3}) yd|a loss of (\d{1,3}) yd|(no gain))',
            ['gain', 'loss', 'nothing']
        ) AS yards
    FROM ${latest_plays}
)
SELECT play_id,
    CASE parts.marker
        WHEN ' pass complete to ' THEN 'complete'
        WHEN ' pass incomplete' THEN 'incomplete'
        WHEN ' pass intercepted by ' THEN 'intercepted'
        WHEN ' sacked by ' THEN 'sacked'
        ELSE 'run'
    END AS action,
    parts.actor AS actor,
    if(action IN ('run', 'incomplete'), NULL, parts.other) AS other_player,
    coalesce(
        try_cast(yards.gain AS INT), -try_cast(yards.loss AS INT), if(yards.nothing <> '', 0, NULL)
    ) AS text_yards,
    text_yards = yards_gained AS yards_agree
FROM split
WHERE parts.marker <> ''
