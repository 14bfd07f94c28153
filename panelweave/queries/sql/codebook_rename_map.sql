SELECT variable_code, variable_name, row_no,
       coalesce(regexp_matches(variable_name, '[^\t-\r\x{85}\pZ]'), false) AS usable
FROM codebook_values WHERE variable_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY variable_code ORDER BY row_no) = 1
