WITH recruits AS (
    SELECT *, lower(regexp_replace(strip_accents(name), '[^A-Za-z]', '', 'g')) AS plain
    FROM player_recruiting
    WHERE player_id IS NULL
), players AS (
    SELECT *, lower(regexp_replace(strip_accents(name), '[^A-Za-z]', '', 'g')) AS plain
    FROM player_usage
), pairs AS (
    SELECT recruit_id, p.player_id AS candidate, levenshtein(r.plain, p.plain)::INT AS edits
    FROM recruits r JOIN players p ON p.team = r.team AND p.year BETWEEN r.year AND r.year + 4
    WHERE r.plain <> '' AND p.plain <> ''
)
SELECT recruit_id, first(candidate ORDER BY edits, candidate) AS player_id,
    min(edits) AS name_distance, count(DISTINCT candidate) AS candidates
FROM pairs
WHERE edits <= 2
GROUP BY ALL
