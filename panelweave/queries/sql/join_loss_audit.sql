-- uses: roster, answers, homes, register
WITH keyed AS (
    SELECT 'fk' AS role, wave, individual_id, household_id, survey_year FROM roster
    UNION ALL SELECT 'f', wave, individual_id, household_id, survey_year FROM answers
    UNION ALL SELECT 'h', wave, NULL, household_id, survey_year FROM homes
    UNION ALL SELECT 'hk', wave, NULL, household_id, survey_year FROM register
), partners AS (
    SELECT role, wave,
           bool_or(role = 'fk') OVER member AS listed, bool_or(role = 'f') OVER member AS answered,
           bool_or(role = 'fk') OVER home AS inhabited, bool_or(role = 'h') OVER home AS surveyed,
           bool_or(role = 'hk') OVER home AS registered
    FROM keyed
    WINDOW member AS (PARTITION BY wave, individual_id, household_id, survey_year),
           home AS (PARTITION BY wave, household_id, survey_year)
)
SELECT wave,
       count(*) FILTER (role = 'f' AND NOT listed) AS n_survey_off_roster,
       count(*) FILTER (role = 'fk' AND NOT answered) AS n_roster_no_survey,
       count(*) FILTER (role = 'fk' AND NOT surveyed) AS n_roster_no_household,
       count(*) FILTER (role = 'fk' AND NOT registered) AS n_roster_unregistered,
       count(*) FILTER (role = 'h' AND NOT (inhabited AND registered)) AS n_household_unused,
       count(*) FILTER (role = 'hk' AND NOT inhabited) AS n_household_only
FROM partners GROUP BY wave
