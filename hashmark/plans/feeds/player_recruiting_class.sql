SELECT * FROM ${all_high_school_recruits} WHERE year = 2019
