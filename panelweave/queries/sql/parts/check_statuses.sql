-- uses: out_of_range_counts, reconcile_raw_counts, reconcile_published, null_key_profile, duplicate_summary, share_drift, metric_drift
SELECT check_name, CASE WHEN n > 0 THEN severity ELSE 'PASSED' END AS status,
       coalesce(n, 0)::BIGINT AS n_violations
FROM (SELECT 'wave_range' AS check_name, 'FAILED' AS severity, sum(n_outside) AS n
      FROM out_of_range_counts
      UNION ALL SELECT 'raw_counts', 'FAILED', count(*) FROM reconcile_raw_counts WHERE mismatch
      UNION ALL SELECT 'published_sizes', 'FAILED', count(*) FROM reconcile_published WHERE mismatch
      UNION ALL SELECT 'null_keys', 'FLAG', sum(n_null) FROM null_key_profile
      UNION ALL SELECT 'duplicates', 'INFO', n_rows FROM duplicate_summary
      UNION ALL SELECT 'share_drift', 'FLAG', count(*) FROM share_drift
      UNION ALL SELECT 'metric_drift', 'FLAG', count(*) FROM metric_drift)
