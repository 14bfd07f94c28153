-- uses: panel
SELECT wave,
       nullif(count(DISTINCT individual_id) FILTER (max_panel_length = 2), 0) AS len_2,
       nullif(count(DISTINCT individual_id) FILTER (max_panel_length = 3), 0) AS len_3,
       nullif(count(DISTINCT individual_id) FILTER (max_panel_length = 4), 0) AS len_4,
       count(DISTINCT individual_id) AS total,
       (SELECT count(DISTINCT individual_id) FROM panel) AS people_all_waves
FROM panel WHERE max_panel_length IS NOT NULL GROUP BY wave
