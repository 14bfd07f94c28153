-- uses: role_cells
WITH schemes AS (
    SELECT variable_code, wave, try_cast(regexp_extract(value_code, $whole) AS TINYINT) AS value,
           translate(trim(arg_max(value_label, row_no), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS label
    FROM codebook_values
    WHERE wave IS NOT NULL AND value IS NOT NULL AND trim(value_label, ' ') <> '' GROUP BY ALL
), newest AS (
    SELECT * FROM schemes QUALIFY wave = max(wave) OVER (PARTITION BY variable_code)
), counts AS (
    SELECT variable_code, wave, number::TINYINT AS old_value, count(*) AS n_cells
    FROM role_cells
    WHERE table_name LIKE '%survey' AND declared_type = 'tinyint' AND number IS NOT NULL
      AND variable_code IN (SELECT variable_code FROM schemes)
    GROUP BY ALL
)
SELECT c.variable_code, c.wave, old_value, min(n.value) AS new_value, n_cells
FROM counts c
LEFT JOIN schemes s ON s.variable_code = c.variable_code AND s.wave = c.wave AND s.value = old_value
LEFT JOIN newest n ON n.variable_code = c.variable_code AND n.label = s.label
GROUP BY ALL
