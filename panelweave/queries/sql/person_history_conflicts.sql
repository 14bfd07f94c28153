-- uses: current_roster
SELECT * EXCLUDE (applies)
FROM (SELECT b.wave, b.individual_id, b.survey_year,
             unnest(['sex_changed', 'birth_year_changed', 'age_jump']) AS problem,
             a.survey_year AS previous_year,
             unnest([a.fk090, a.fk080, a.fk070])::INTEGER AS previous_value,
             unnest([b.fk090, b.fk080, b.fk070])::INTEGER AS current_value,
             unnest([a.fk090 <> b.fk090, a.fk080 <> b.fk080,
                     abs(b.years_of_age::INTEGER - a.years_of_age
                         - b.survey_year + a.survey_year) > 1]) AS applies
      FROM current_roster b
      ASOF JOIN current_roster a
          ON a.wave = b.wave AND a.individual_id = b.individual_id AND b.survey_year > a.survey_year)
WHERE applies
