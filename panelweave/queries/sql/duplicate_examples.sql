-- uses: duplicate_keys
SELECT row_number() OVER (ORDER BY wave, max_panel_length, survey_year, individual_id)::INTEGER
       AS example_no, *
FROM (SELECT wave, max_panel_length, survey_year, individual_id FROM duplicate_keys
      QUALIFY row_number() OVER (
          PARTITION BY individual_id ORDER BY wave, max_panel_length, survey_year) = 1
      ORDER BY md5(coalesce('42:' || individual_id, '42')), individual_id LIMIT 30)
