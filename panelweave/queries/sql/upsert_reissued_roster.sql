-- uses: current_roster, accepted_lines
WITH versions AS (
    SELECT wave, individual_id, survey_year, false AS reissued,
           {'household_id': household_id, 'age': fk070, 'sex': fk090, 'weight': fk060} AS content
    FROM current_roster
    UNION ALL
    SELECT wave, individual_id, survey_year, true,
           arg_max(struct_pack(household_id, age, sex, weight), line_id)
    FROM accepted_lines
    WHERE file_role = 'fk' AND individual_id IS NOT NULL AND survey_year IS NOT NULL
    GROUP BY wave, individual_id, survey_year
)
SELECT wave, individual_id, survey_year, latest.*, action
FROM (SELECT wave, individual_id, survey_year, arg_max(content, reissued::INTEGER) AS latest,
             CASE WHEN bool_and(reissued) THEN 'inserted' WHEN count(*) = 1 THEN 'kept'
                  WHEN count(DISTINCT content) = 1 THEN 'unchanged' ELSE 'updated' END AS action
      FROM versions GROUP BY wave, individual_id, survey_year)
