SELECT year, play_type,
    count(*) FILTER (has_pass AND NOT has_run) AS pass_only,
    count(*) FILTER (has_run AND NOT has_pass) AS run_only,
    count(*) FILTER (has_pass AND has_run) AS both_words,
    count(*) FILTER (NOT has_pass AND NOT has_run) AS neither_word,
    count(*) FILTER (
        NOT has_pass AND NOT has_run AND regexp_matches(play_text, '[pP][aA][sS][sS]|[rR][uU][nN]')
    ) AS case_misses,
    count(*) FILTER (
        has_run AND NOT regexp_matches(play_text, '(^|[^A-Za-z])run([^A-Za-z]|$)')
    ) AS run_inside_word
FROM (
    SELECT *, play_text LIKE '%pass%' AS has_pass, play_text LIKE '%run%' AS has_run
    FROM ${prepare_plays}
)
GROUP BY ALL
