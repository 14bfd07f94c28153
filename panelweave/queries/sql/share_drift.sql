-- uses: panel_length_shares
SELECT wave, panel_length, lag(wave) OVER earlier AS previous_wave,
       lag(pct) OVER earlier AS previous_pct, pct, pct - previous_pct AS delta
FROM panel_length_shares
WINDOW earlier AS (PARTITION BY panel_length ORDER BY wave)
QUALIFY abs(delta) > 10
