-- uses: current_answers, price_levels
WITH visits AS (
    SELECT wave, individual_id, survey_year, fi010,
           fg140 * ((SELECT arg_max(price_level, price_year) FROM price_levels) / price_level) AS income
    FROM current_answers LEFT JOIN price_levels ON price_year = survey_year
    WHERE year_of_wave BETWEEN 1 AND 4),
changes AS (
    SELECT wave, event.survey_year AS event_year, seen.survey_year, event.fi010 = 4 AS lost,
           seen.income - baseline.income AS change
    FROM visits AS baseline
    JOIN visits AS event USING (wave, individual_id)
    JOIN visits AS seen USING (wave, individual_id)
    WHERE event.survey_year = baseline.survey_year + 1 AND seen.survey_year <> baseline.survey_year
      AND baseline.fi010 IN (1, 2) AND event.fi010 IN (1, 2, 4)),
arms AS (
    SELECT wave, event_year, survey_year, lost, count(*) AS n, avg(change) AS mean, var_samp(change) AS spread
    FROM changes WHERE change IS NOT NULL GROUP BY ALL)
SELECT wave, event_year, survey_year, losses.n AS n_losses, controls.n AS n_controls,
       losses.mean - controls.mean AS effect,
       sqrt(losses.spread / losses.n + controls.spread / controls.n) AS standard_error
FROM arms AS losses JOIN arms AS controls USING (wave, event_year, survey_year)
WHERE losses.lost AND NOT controls.lost
