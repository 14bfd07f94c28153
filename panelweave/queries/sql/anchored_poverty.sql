-- uses: poverty_rates, price_levels
WITH people AS (SELECT *, (2000 + wave[:2]::INTEGER)::SMALLINT AS anchor_year FROM ranked_incomes),
judged AS (
    SELECT people.*, later.price_level / anchor.price_level AS price_ratio,
           price_ratio * rates.poverty_line AS anchored_line
    FROM people
    LEFT JOIN price_levels AS later ON later.price_year = people.survey_year
    LEFT JOIN price_levels AS anchor ON anchor.price_year = anchor_year
    LEFT JOIN poverty_rates AS rates ON rates.wave = people.wave AND rates.survey_year = anchor_year)
SELECT wave, survey_year, anchor_year, count(*) AS n_people, price_ratio, anchored_line,
       if(anchored_line IS NULL, NULL, 100 * sum(if(income < anchored_line, weight, 0)) / sum(weight)) AS pct_poor
FROM judged
GROUP BY wave, survey_year, anchor_year, price_ratio, anchored_line
