-- uses: roster
SELECT wave, individual_id, max(row_length) AS max_panel_length, min(survey_year) AS first_year,
       max(survey_year) AS last_year, count(DISTINCT survey_year)::INTEGER AS n_years
FROM roster WHERE individual_id IS NOT NULL GROUP BY wave, individual_id
