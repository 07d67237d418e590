SELECT * FROM ${plays_without_nan} WHERE COLUMNS(*) IS NOT NULL
