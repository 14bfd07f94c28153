-- uses: current_homes
SELECT wave, household_id, survey_year, hg110 AS hh_income,
       0.6745 * off / nullif(median(abs(off)) OVER (PARTITION BY wave, survey_year), 0) AS score
FROM (SELECT *, ln(hg110) - median(ln(hg110)) OVER (PARTITION BY wave, survey_year) AS off
      FROM current_homes WHERE hg110 > 0)
QUALIFY abs(score) > 3.5
