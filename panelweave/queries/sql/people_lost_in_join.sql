-- uses: panel
WITH raw AS (
    SELECT wave, fkimlik AS individual_id, year::SMALLINT AS survey_year, count(*) AS n_rows,
           if(bool_or(regexp_matches(fk010, $whole)), 'unregistered_household', 'unreadable_year')
           AS cause
    FROM (SELECT *, try_cast(regexp_extract(fk010, $decimal) AS DOUBLE) AS year FROM person_roster)
    WHERE year = floor(year) AND year BETWEEN -32768 AND 32767 AND fkimlik NOT IN $missing
    GROUP BY wave, fkimlik, year
)
SELECT * FROM raw ANTI JOIN panel USING (wave, individual_id, survey_year)
