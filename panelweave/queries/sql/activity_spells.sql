-- uses: current_answers
WITH months AS (
    SELECT *, 12 * start_year + start_month AS t
    FROM (SELECT wave, individual_id, survey_year::INTEGER AS start_year,
                 unnest(range(1, 13))::INTEGER AS start_month,
                 unnest([fi340a, fi340b, fi340c, fi340d, fi340e, fi340f,
                         fi340g, fi340h, fi340i, fi340j, fi340k, fi340l]) AS activity
          FROM current_answers)
    WHERE activity IS NOT NULL
), runs AS (
    SELECT *, t - row_number() OVER (PARTITION BY wave, individual_id, activity ORDER BY t) AS run,
           coalesce(lag(t) OVER history = t - 1, false) AS after_known,
           coalesce(lead(t) OVER history = t + 1, false) AS before_known
    FROM months WINDOW history AS (PARTITION BY wave, individual_id ORDER BY t)
)
SELECT wave, individual_id, min(start_year) AS start_year, arg_min(start_month, t) AS start_month,
       activity, count(*)::INTEGER AS n_months,
       arg_min(after_known, t) AS start_seen, arg_max(before_known, t) AS end_seen
FROM runs GROUP BY wave, individual_id, activity, run
