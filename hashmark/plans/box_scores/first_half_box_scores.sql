SELECT whole.* REPLACE (
    overall_explosive_first_half AS overall_explosive,
    overall_ppa_first_half AS overall_ppa,
    passing_ppa_first_half AS passing_ppa,
    rushing_ppa_first_half AS rushing_ppa
)
FROM ${team_box_scores} whole JOIN ${period_sections} USING (game_id, position)
