-- uses: roster
SELECT wave, array_to_string([if(list_contains(years, y), '1', '0') FOR y IN [1, 2, 3, 4]], '')
       AS pattern, weight_length, count(*) AS n_people
FROM (SELECT wave, list(year_of_wave) AS years, coalesce(max(row_length), 0)::INTEGER weight_length
      FROM roster WHERE individual_id IS NOT NULL GROUP BY wave, individual_id)
GROUP BY ALL
