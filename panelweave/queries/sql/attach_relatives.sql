-- uses: current_roster, current_answers
WITH given AS (
    SELECT wave, survey_year, individual_id, fe030 AS schooling, fi010 AS activity, fg140 AS income
    FROM current_answers)
SELECT person.wave, person.individual_id, person.survey_year, own.schooling, own.activity, own.income,
       father.schooling AS father_schooling, father.activity AS father_activity, father.income AS father_income,
       mother.schooling AS mother_schooling, mother.activity AS mother_activity, mother.income AS mother_income,
       spouse.schooling AS spouse_schooling, spouse.activity AS spouse_activity, spouse.income AS spouse_income
FROM current_roster AS person
LEFT JOIN given AS own USING (wave, survey_year, individual_id)
LEFT JOIN given AS father ON father.wave = person.wave AND father.survey_year = person.survey_year
    AND father.individual_id = nullif(fk220, person.individual_id)
LEFT JOIN given AS mother ON mother.wave = person.wave AND mother.survey_year = person.survey_year
    AND mother.individual_id = nullif(fk230, person.individual_id)
LEFT JOIN given AS spouse ON spouse.wave = person.wave AND spouse.survey_year = person.survey_year
    AND spouse.individual_id = nullif(fk240, person.individual_id)
