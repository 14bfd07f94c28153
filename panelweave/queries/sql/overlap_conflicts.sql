-- uses: current_roster
SELECT individual_id, survey_year, variable_code, count(*)::INTEGER AS n_waves,
       count(DISTINCT value)::INTEGER AS n_values,
       arg_min(value, wave) AS earliest_value, arg_max(value, wave) AS latest_value
FROM (SELECT *, unnest(['hkimlik', 'fk070', 'fk080', 'fk090']) AS variable_code,
             unnest([household_id, years_of_age::VARCHAR, fk080::VARCHAR, fk090::VARCHAR]) AS value
      FROM current_roster)
WHERE value IS NOT NULL GROUP BY individual_id, survey_year, variable_code HAVING n_values > 1
