-- uses: four_year_incomes, income_deciles
WITH fifths AS (
    SELECT wave, individual_id, year_of_wave, weight,
           1 + count(*) FILTER (cut_point < income)::INTEGER AS fifth
    FROM four_year_incomes JOIN income_deciles USING (wave, survey_year)
    WHERE decile IN (2, 4, 6, 8) GROUP BY wave, individual_id, year_of_wave, weight
)
SELECT wave, a.fifth AS from_fifth, b.fifth AS to_fifth, count(*) AS n_people,
       sum(a.weight) AS total_weight,
       sum(a.weight) / sum(sum(a.weight)) OVER (PARTITION BY wave, a.fifth) AS probability
FROM fifths a JOIN fifths b USING (wave, individual_id)
WHERE a.year_of_wave = 1 AND b.year_of_wave = 4 GROUP BY wave, a.fifth, b.fifth
