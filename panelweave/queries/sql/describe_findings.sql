-- uses: out_of_range_counts, reconcile_published, null_key_profile, metric_drift
SELECT 'wave_range' AS check_name, count(*) AS n_findings,
       string_agg(format('{}: {} rows outside [{}, {}]', wave, n_outside, first_year, last_year),
                  '; ' ORDER BY wave) AS detail
FROM out_of_range_counts
UNION ALL
SELECT 'published_sizes', count(*),
       string_agg(format('{} pl={}: got {:,}, expected {:,} (delta {}{:,})', wave, panel_length,
                         observed, published, if(delta < 0, '-', '+'), abs(delta)),
                  '; ' ORDER BY wave, panel_length DESC)
FROM reconcile_published WHERE mismatch
UNION ALL
SELECT 'null_keys', count(*),
       string_agg(column_name || ': ' || n_null, ', ' ORDER BY list_position(
           ['wave', 'max_panel_length', 'survey_year', 'individual_id'], column_name))
FROM null_key_profile WHERE n_null > 0
UNION ALL
SELECT 'metric_drift', count(*),
       string_agg(format('{}: {}→{}: {:+.2f}', metric, previous_wave, wave, delta), '; '
                  ORDER BY wave, list_position(['pct_female', 'mean_age', 'pct_urban'], metric))
FROM metric_drift
