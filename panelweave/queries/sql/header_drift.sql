-- uses: file_headers
WITH neighbours AS (
    SELECT *, lag(wave) OVER earlier AS previous_wave, lag(names) OVER earlier AS previous_names
    FROM file_headers WHERE len(names) > 0
    WINDOW earlier AS (PARTITION BY file_role ORDER BY wave)
)
SELECT DISTINCT file_role, wave, variable_code, previous_wave,
       CASE WHEN variable_code IN names THEN 'added' ELSE 'dropped' END AS change
FROM (SELECT *, unnest(names || previous_names) AS variable_code FROM neighbours)
WHERE list_contains(names, variable_code) <> list_contains(previous_names, variable_code)
