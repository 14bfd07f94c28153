-- uses: wave_profile
SELECT wave, metric, previous_wave, previous_value, metric_value,
       metric_value - previous_value AS delta, threshold
FROM (SELECT b.wave, a.wave AS previous_wave,
             unnest(['pct_female', 'mean_age', 'pct_urban']) AS metric,
             unnest([2e0, 1e0, 3e0]) AS threshold,
             unnest([a.pct_female, a.mean_age, a.pct_urban]) AS previous_value,
             unnest([b.pct_female, b.mean_age, b.pct_urban]) AS metric_value
      FROM wave_profile a JOIN wave_profile b ON b.wave_pos = a.wave_pos + 1)
WHERE abs(delta) > threshold
