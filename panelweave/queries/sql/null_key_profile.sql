-- uses: panel
SELECT column_name, n_null, CASE WHEN n_null = 0 THEN 'PASSED' ELSE 'FLAG' END AS status
FROM (SELECT count(*) - count(COLUMNS(['wave', 'max_panel_length', 'survey_year', 'individual_id']))
      FROM panel)
UNPIVOT (n_null FOR column_name IN (COLUMNS(*)))
