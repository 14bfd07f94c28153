-- uses: current_roster
SELECT p.wave, p.individual_id, p.survey_year, relation, target_id,
       CASE WHEN target_id = p.individual_id THEN 'self'
            WHEN t.individual_id IS NULL THEN 'dangling'
            WHEN relation = 'spouse' AND t.fk240 IS DISTINCT FROM p.individual_id THEN 'not_returned'
            WHEN relation <> 'spouse' AND t.fk080 >= p.fk080 THEN 'parent_not_older' END AS problem
FROM (SELECT *, unnest(['father', 'mother', 'spouse']) AS relation,
             unnest([fk220, fk230, fk240]) AS target_id
      FROM current_roster) p
LEFT JOIN current_roster t
    ON t.wave = p.wave AND t.survey_year = p.survey_year AND t.individual_id = target_id
WHERE target_id IS NOT NULL AND problem IS NOT NULL
