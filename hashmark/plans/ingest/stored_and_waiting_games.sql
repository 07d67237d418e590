SELECT * FROM ${games_without_nan} UNION ALL BY NAME SELECT * FROM ${decoded_responses}
