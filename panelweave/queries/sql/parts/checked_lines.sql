-- uses: split_lines, declared_types
-- Each non-empty line with the reason to reject it, if any, and its filled cells by name.
WITH cells AS (
    SELECT line_id, position, cell,
           CASE WHEN list_position(names, names[position]) = position THEN names[position]
                ELSE 'unlisted ' || position END AS variable_code
    FROM (SELECT line_id, names, unnest(cells) AS cell, generate_subscripts(cells, 1) AS position
          FROM split_lines WHERE fault IS NULL)
    WHERE cell NOT IN $missing
), judged AS (
    SELECT line_id, count(*) AS n_filled, map(list(variable_code), list(cell)) AS filled,
           arg_min(variable_code, position) FILTER (declared_type IS NOT NULL AND NOT coalesce(
               CASE WHEN declared_type LIKE '%int' THEN regexp_matches(cell, $whole)
                    ELSE regexp_matches(cell, $decimal) END
               AND try_cast(cell AS DOUBLE) BETWEEN lowest AND highest, false)) AS bad_variable
    FROM cells LEFT JOIN declared_types USING (variable_code)
    GROUP BY line_id
)
SELECT line_id, wave, file_role, line_text, filled, coalesce(n_filled, 0)::INTEGER AS n_filled,
       coalesce(fault, CASE WHEN bad_variable IS NOT NULL THEN 'bad_cell' END) AS reason,
       bad_variable AS variable_code
FROM split_lines LEFT JOIN judged USING (line_id)
