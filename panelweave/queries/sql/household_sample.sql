-- uses: register
SELECT household_id, stratum, n / ceil(n / 10) AS expansion,
       (SELECT count(*) FROM person_roster WHERE hkimlik = household_id) AS n_roster,
       (SELECT count(*) FROM person_survey WHERE hkimlik = household_id) AS n_person_survey,
       (SELECT count(*) FROM household_survey WHERE hkimlik = household_id) AS n_household_survey,
       (SELECT count(*) FROM household_register WHERE hkimlik = household_id) AS n_register
FROM (SELECT *, count(*) OVER (PARTITION BY stratum) AS n, row_number() OVER (
                 PARTITION BY stratum ORDER BY md5('42:' || household_id), household_id) AS place
      FROM (SELECT household_id, min(wave) AS stratum FROM register
            WHERE household_id IS NOT NULL GROUP BY household_id))
WHERE place <= ceil(n / 10)
