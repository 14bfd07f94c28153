-- uses: current_roster, current_answers
SELECT wave, individual_id, weights[4] AS weight,
       states[1] AS activity_1, states[2] AS activity_2,
       states[3] AS activity_3, states[4] AS activity_4,
       incomes[1] AS income_1, incomes[2] AS income_2,
       incomes[3] AS income_3, incomes[4] AS income_4, n_households
FROM (SELECT wave, individual_id, list(fk060_4 ORDER BY survey_year) AS weights,
             list(fi010 ORDER BY survey_year) AS states, list(fg140 ORDER BY survey_year) AS incomes,
             count(DISTINCT r.household_id)::INTEGER AS n_households
      FROM current_roster r LEFT JOIN current_answers USING (wave, individual_id, survey_year)
      WHERE r.year_of_wave BETWEEN 1 AND 4 GROUP BY ALL)
WHERE weights[4] IS NOT NULL
