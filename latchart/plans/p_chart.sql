-- Fraction defective per usable lot against its line's limits.
WITH u AS (SELECT * FROM lot_inspections
           WHERE units_inspected IS NOT NULL AND defectives IS NOT NULL AND NOT isnan(units_inspected)
             AND units_inspected >= 1 AND units_inspected = floor(units_inspected)
             AND defectives >= 0 AND defectives <= units_inspected),
l AS (SELECT line_id, sum(defectives) / sum(units_inspected) AS pbar FROM u GROUP BY ALL),
j AS (SELECT u.inspection_id, u.line_id, u.units_inspected AS n, u.defectives / u.units_inspected AS p,
             pbar, greatest(0, pbar - 3 * sqrt(pbar * (1 - pbar) / u.units_inspected)) AS lcl,
             least(1, pbar + 3 * sqrt(pbar * (1 - pbar) / u.units_inspected)) AS ucl
      FROM u JOIN l USING (line_id))
SELECT inspection_id, line_id, n, CAST(round(CAST(p AS DECIMAL(28,10)), 4) AS DOUBLE) AS p,
       CAST(round(CAST(lcl AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl,
       CAST(round(CAST(pbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
       CAST(round(CAST(ucl AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl, p > ucl OR p < lcl AS out
FROM j
