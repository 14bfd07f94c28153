SELECT price_year, arg_max(cpi, entry_id) AS price_level
FROM price_index
WHERE isfinite(cpi) AND cpi > 0
GROUP BY price_year
