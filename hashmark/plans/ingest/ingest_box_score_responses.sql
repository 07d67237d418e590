WITH newest AS (
    SELECT response_id, game_id, body -> '$.teams' AS teams
    FROM ${response_statuses}
    WHERE dataset = 'box_scores' AND status = 'ok' AND game_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, response_id DESC)
), positions AS (
    SELECT *, unnest(range(list_max(json_array_length(
        teams, ['$.explosive', '$.s1', '$.s2', '$.ppa', '$.s4', '$.s5']
    ))::BIGINT)) AS i
    FROM newest
), numbers AS (
    SELECT *, [
        if(regexp_full_match(text, ${number_pattern}), try_cast(text AS DOUBLE), NULL)
        FOR text IN [
            json_extract_string(teams, format(path, i)) FOR path IN [
                '$.explosive[{}].overall.total', '$.s1[{}].m1', '$.s1[{}].shared', '$.s2[{}].m2',
                '$.ppa[{}].overall.total', '$.ppa[{}].passing.total', '$.ppa[{}].rushing.total',
                '$.s4[{}].m4', '$.s5[{}].m5'
            ]
        ]
    ] AS n
    FROM positions
)
SELECT game_id, i::INT AS position, n[1] AS overall_explosive,
    json_extract_string(teams, format('$.s1[{}].team', i)) AS team,
    n[2] AS m1, n[3] AS shared, n[4] AS m2,
    n[5] AS overall_ppa, n[6] AS passing_ppa, n[7] AS rushing_ppa,
    n[8] AS m4, n[9] AS m5, response_id
FROM numbers
