-- uses: current_answers
WITH months AS (
    SELECT wave, individual_id, survey_year::INTEGER AS year, unnest(range(1, 13))::INTEGER AS month,
           unnest([fi340a, fi340b, fi340c, fi340d, fi340e, fi340f,
                   fi340g, fi340h, fi340i, fi340j, fi340k, fi340l]) AS activity
    FROM current_answers
), pairs AS (
    SELECT b.wave, b.month, (a.activity <> b.activity)::INTEGER AS changed
    FROM months a
    JOIN months b ON a.wave = b.wave AND a.individual_id = b.individual_id
        AND 12 * a.year + a.month + 1 = 12 * b.year + b.month
    WHERE changed IS NOT NULL
)
SELECT wave, month, count(*) AS n_pairs, sum(changed)::BIGINT AS n_changes,
       100 * avg(changed) AS pct_changed,
       avg(changed) / (SELECT nullif(avg(o.changed), 0) FROM pairs o
                       WHERE o.wave = p.wave AND o.month <> p.month) AS ratio
FROM pairs p GROUP BY wave, month
