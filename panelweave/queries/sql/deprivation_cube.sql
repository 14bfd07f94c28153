-- uses: current_homes
SELECT grouping(wave, hb020, hh020)::INTEGER AS group_level, wave, hb020 AS urban_rural,
       hh020 AS tenure, count(*) AS n_records, avg(score) AS mean_score,
       100 * avg((score >= 4)::INTEGER) AS pct_deprived
FROM (SELECT *, len([has FOR has IN [he080 = 2, he090 = 2, he100 = 2, he110 = 2, hh160 = 2,
                     hh170 = 2, hh200 = 2, hh240 = 2, he020 IN (1, 2)] IF has]) AS score
      FROM current_homes)
GROUP BY CUBE (wave, hb020, hh020) HAVING count(*) > 0
