-- uses: role_cells
WITH counts AS (
    SELECT variable_code, wave, number, count(number) AS n
    FROM role_cells WHERE table_name LIKE '%survey' AND declared_type = 'tinyint' GROUP BY ALL
), pairs AS (
    SELECT variable_code, wave, lag(wave) OVER earlier AS previous_wave,
           lag(sum(n)) OVER earlier::BIGINT AS n_previous, sum(n)::BIGINT AS n_current
    FROM counts GROUP BY variable_code, wave
    WINDOW earlier AS (PARTITION BY variable_code ORDER BY wave)
    QUALIFY previous_wave IS NOT NULL
), gaps AS (
    SELECT p.*, number, sum(if(c.wave = p.wave, n / n_current, -n / n_previous)) AS gap
    FROM pairs p
    JOIN counts c ON c.variable_code = p.variable_code AND c.wave IN (p.wave, previous_wave)
    GROUP BY ALL
)
SELECT variable_code, wave, previous_wave, n_previous, n_current,
       sum(abs(gap)) FILTER (n_previous > 0 AND n_current > 0) / 2 AS distance
FROM gaps GROUP BY ALL
