SELECT COLUMNS(lambda name: name NOT LIKE '%rank') FROM ${team_profiles} ORDER BY team
