SELECT * REPLACE (CASE yard_line WHEN 0 THEN 1 WHEN 100 THEN 99 ELSE yard_line END AS yard_line)
FROM ${orient_yard_line}
