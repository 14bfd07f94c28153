-- uses: current_roster, current_answers
WITH people AS (
    SELECT wave, survey_year, r.household_id, fk060 AS w, fg140 AS y,
           sum(fk060) OVER population AS total, sum(fk060 * fg140) OVER population / total AS mean
    FROM current_roster r JOIN current_answers USING (wave, individual_id, survey_year)
    WHERE r.household_id IS NOT NULL AND fk060 > 0 AND fg140 IS NOT NULL
    WINDOW population AS (PARTITION BY wave, survey_year)
)
SELECT wave, survey_year, sum(n)::BIGINT AS n_people, count(*) AS n_households,
       any_value(mean) AS mean_income,
       sqrt(count(*) / nullif(count(*) - 1, 0) * sum(z * z)) AS standard_error
FROM (SELECT wave, survey_year, any_value(mean) AS mean, count(*) AS n,
             sum(w * (y - people.mean) / total) AS z
      FROM people GROUP BY wave, survey_year, household_id)
GROUP BY wave, survey_year
