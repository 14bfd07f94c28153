-- uses: parse_value_labels
WITH cleaned AS (
    SELECT row_no, nullif(regexp_replace(COLUMNS('^variable_|topic'),
                                         '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '')
    FROM codebook_variables
), labels AS (
    SELECT row_no, count(*) AS n_labels,
           map_from_entries(list((value_code, value_label)
                                 ORDER BY value_code::DOUBLE, value_code)) AS value_labels
    FROM parse_value_labels GROUP BY row_no
)
SELECT variable_name, variable_code AS source_code, variable_label, topic,
       coalesce(n_labels, 0)::INTEGER AS n_value_labels,
       min(row_no) OVER (PARTITION BY variable_name) AS first_row_no,
       nullif(json_merge_patch('{}', json_object('label', variable_label, 'topic', topic,
           'source_code', variable_code, 'value_labels', value_labels))::VARCHAR, '{}') codebook_json
FROM cleaned LEFT JOIN labels USING (row_no) WHERE variable_name IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY variable_name)
