-- uses: ranked_incomes
WITH levels AS (
    SELECT wave, survey_year, income, count(*) AS n, sum(weight) AS w FROM ranked_incomes GROUP BY ALL
), pairs AS (
    SELECT wave, survey_year, sum(a.w * b.w * abs(a.income - b.income)) AS gaps
    FROM levels a JOIN levels b USING (wave, survey_year) GROUP BY ALL
)
SELECT wave, survey_year, sum(n)::BIGINT AS n_people, sum(w * income) / sum(w) AS mean_income,
       CASE WHEN mean_income > 0 THEN round(gaps / (2 * pow(sum(w), 2) * mean_income), 8) END AS gini
FROM levels JOIN pairs USING (wave, survey_year) GROUP BY wave, survey_year, gaps
