-- uses: current_answers, current_homes
SELECT wave, household_id, survey_year, hg110 AS reported, parts::DOUBLE AS expected,
       (stated - parts)::DOUBLE AS gap, n_members, n_unknown
FROM (SELECT wave, household_id, survey_year, hg110, hg110::DECIMAL(28, 6) AS stated,
             coalesce(hg070, 0)::DECIMAL(28, 6) + coalesce(sum(fg140::DECIMAL(28, 6)), 0) AS parts,
             count(individual_id) AS n_members, count(individual_id) - count(fg140) AS n_unknown
      FROM current_homes LEFT JOIN current_answers USING (wave, household_id, survey_year)
      GROUP BY wave, household_id, survey_year, hg110, hg070)
WHERE abs(stated - parts) > 1 AND abs(stated - parts) * 100 > abs(stated)
