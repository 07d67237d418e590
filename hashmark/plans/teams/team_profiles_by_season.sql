SELECT * EXCLUDE (attacks, defends) FROM ${profile_columns} WHERE year IS NOT NULL AND attacks
