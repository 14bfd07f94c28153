-- uses: poverty_rates, current_answers
WITH people AS (
    SELECT wave, survey_year, r.household_id, weight, income, years_of_age AS age,
           age BETWEEN 18 AND 59 AND NOT (age < 25 AND fi010 IS NOT DISTINCT FROM 5) AS can_work,
           [CASE WHEN m IN (1, 3) THEN 1 WHEN m = 2 THEN 0.5 ELSE 0 END
            FOR m IN [fi340a, fi340b, fi340c, fi340d, fi340e, fi340f,
                      fi340g, fi340h, fi340i, fi340j, fi340k, fi340l] IF m BETWEEN 1 AND 7] AS work
    FROM current_roster r
    JOIN equivalised_income USING (wave, individual_id, survey_year)
    LEFT JOIN current_answers USING (wave, individual_id, survey_year)
), intensities AS (
    SELECT wave, survey_year, household_id, sum(list_sum(work)) <= 0.2 * sum(len(work)) AS is_low
    FROM people WHERE can_work GROUP BY ALL
), risks AS (
    SELECT wave, survey_year, weight, income < poverty_line AS poor, if(age < 60, is_low, NULL) AS low_work,
           if(h.record_id IS NULL, NULL,
           len([has FOR has IN [he080 = 2, he090 = 2, he100 = 2, he110 = 2, hh160 = 2, hh170 = 2,
                hh200 = 2, hh240 = 2, he020 IN (1, 2)] IF has]) >= 4) AS deprived
    FROM people
    LEFT JOIN poverty_rates USING (wave, survey_year)
    LEFT JOIN current_homes h USING (wave, survey_year, household_id)
    LEFT JOIN intensities USING (wave, survey_year, household_id)
    WHERE weight > 0
)
SELECT wave, survey_year, count(*) AS n_people,
       100 * sum(if(poor, weight, 0)) / sum(weight) FILTER (poor IS NOT NULL) AS pct_poor,
       100 * sum(if(deprived, weight, 0)) / sum(weight) FILTER (deprived IS NOT NULL) AS pct_deprived,
       100 * sum(if(low_work, weight, 0)) / sum(weight) FILTER (low_work IS NOT NULL) AS pct_low_work,
       100 * sum(if(poor OR deprived OR low_work, weight, 0))
           / sum(weight) FILTER (wave <> '06070809' AND coalesce(poor, deprived, low_work) IS NOT NULL)
           AS pct_at_risk,
       count(*) - count(poor) AS n_no_income, count(*) - count(deprived) AS n_no_hardships,
       count(*) - count(low_work) AS n_no_work,
       count(*) - count(coalesce(poor, deprived, low_work)) AS n_unjudged
FROM risks GROUP BY ALL
