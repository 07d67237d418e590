SELECT * REPLACE (if(yard_line + distance > 100, 100 - yard_line, yard_line) AS yard_line)
FROM ${repair_distance}
