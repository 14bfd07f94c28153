-- uses: panel
SELECT f.wave, panel_length, published, count(DISTINCT individual_id) AS observed,
       observed - published AS delta, delta <> 0 AS mismatch
FROM published_sizes f LEFT JOIN panel p ON p.wave = f.wave AND max_panel_length >= panel_length
GROUP BY f.wave, panel_length, published
