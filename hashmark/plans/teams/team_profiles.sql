SELECT * EXCLUDE (year, attacks, defends)
FROM ${profile_columns}
WHERE year IS NULL AND attacks
ORDER BY team
