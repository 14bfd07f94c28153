-- uses: panel
SELECT wave, panel_length,
       count(DISTINCT individual_id) FILTER (max_panel_length >= panel_length) AS n_individuals
FROM (SELECT *, unnest([2, 3, 4]) AS panel_length FROM panel WHERE max_panel_length IS NOT NULL)
GROUP BY wave, panel_length
