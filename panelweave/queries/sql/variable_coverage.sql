-- uses: wide_rows
SELECT wave, variable_code, n_rows, n_filled, 100 * n_filled / n_rows AS pct_filled,
       n_filled = 0 AS absent
FROM (SELECT wave, count(*) AS n_rows, count(individual_id) AS fkimlik,
             count(household_id) AS hkimlik, count(survey_year) AS fb010,
             count(COLUMNS('^altorn|^[fh][a-z][0-9]'))
      FROM wide_rows GROUP BY wave)
UNPIVOT (n_filled FOR variable_code IN (COLUMNS(* EXCLUDE (wave, n_rows))))
