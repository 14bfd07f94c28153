-- uses: panel
SELECT wave, panel_length, count(*) FILTER (max_panel_length = panel_length) AS n_rows,
       round_even(n_rows / count(*) * 100 * 10, 0) / 10 AS pct
FROM (SELECT *, unnest([2, 3, 4]) AS panel_length FROM panel WHERE max_panel_length IS NOT NULL)
GROUP BY wave, panel_length
