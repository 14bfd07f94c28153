-- uses: panel
WITH pooled AS (
    SELECT wave, survey_year, count(DISTINCT individual_id) AS n_pooled
    FROM panel WHERE survey_year IS NOT NULL GROUP BY ALL
), raw AS (
    SELECT wave, year::SMALLINT AS survey_year,
           count(DISTINCT fkimlik) FILTER (fkimlik NOT IN $missing) AS n_raw
    FROM (SELECT *, try_cast(regexp_extract(fk010, $decimal) AS DOUBLE) AS year FROM person_roster)
    WHERE year = floor(year) AND year BETWEEN -32768 AND 32767 GROUP BY wave, year
)
SELECT *, n_pooled - n_raw AS delta, delta IS DISTINCT FROM 0 AS mismatch
FROM pooled FULL JOIN raw USING (wave, survey_year)
