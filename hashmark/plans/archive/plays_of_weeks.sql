SELECT * FROM ${plays_without_nan} WHERE week BETWEEN 1 AND 14
