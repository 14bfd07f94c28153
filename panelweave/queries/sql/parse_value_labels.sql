WITH pieces AS (
    SELECT row_no, unnest(string_split(value_labels, '|')) AS piece,
           generate_subscripts(string_split(value_labels, '|'), 1) AS position
    FROM codebook_variables
), pairs AS (
    SELECT *, [regexp_replace(half, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
               FOR half IN [left(piece, strpos(piece, '=') - 1), piece[strpos(piece, '=') + 1:]]]
              AS halves
    FROM pieces WHERE contains(piece, '=')
)
SELECT row_no, replace(halves[1]::BIGNUM::VARCHAR, '-0', '0') AS value_code,
       arg_max(halves[2], position) AS value_label
FROM pairs WHERE regexp_full_match(halves[1], '[+-]?[0-9]+') GROUP BY ALL
