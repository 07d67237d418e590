SELECT * FROM ${backfill_lines}
