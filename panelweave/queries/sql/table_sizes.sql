-- uses: panel
SELECT coalesce(label, 'total') AS wave,
       count(*) FILTER (source = 'fk') AS n_roster,
       count(*) FILTER (source = 'f') AS n_person_survey,
       count(*) FILTER (source = 'h') AS n_household_survey,
       count(*) FILTER (source = 'hk') AS n_register,
       count(*) FILTER (source = 'panel') AS n_panel
FROM (SELECT wave AS label, 'fk' AS source FROM person_roster
      UNION ALL SELECT wave, 'f' FROM person_survey
      UNION ALL SELECT wave, 'h' FROM household_survey
      UNION ALL SELECT wave, 'hk' FROM household_register
      UNION ALL SELECT wave, 'panel' FROM panel)
GROUP BY ROLLUP (label)
