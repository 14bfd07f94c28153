-- uses: split_lines
SELECT wave, year::SMALLINT AS survey_year, count(*) AS n_lines,
       count(DISTINCT person) FILTER (person NOT IN $missing) AS n_raw
FROM (SELECT wave, cells[list_position(names, 'fkimlik')] AS person,
             try_cast(regexp_extract(cells[list_position(names, 'fk010')], $decimal) AS DOUBLE) AS year
      FROM split_lines WHERE file_role = 'fk' AND fault IS NULL)
WHERE year = floor(year) AND year BETWEEN -32768 AND 32767
GROUP BY wave, year
