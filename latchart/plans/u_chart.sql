-- Defects per unit per usable lot against its line's limits.
WITH u AS (SELECT * FROM lot_inspections
           WHERE defects IS NOT NULL AND defects >= 0 AND units_inspected IS NOT NULL
             AND NOT isnan(units_inspected) AND units_inspected > 0),
l AS (SELECT line_id, sum(defects) / sum(units_inspected) AS ubar FROM u GROUP BY ALL),
j AS (SELECT u.inspection_id, u.line_id, u.units_inspected AS n, u.defects / u.units_inspected AS v,
             ubar, greatest(0, ubar - 3 * sqrt(ubar / u.units_inspected)) AS lcl,
             ubar + 3 * sqrt(ubar / u.units_inspected) AS ucl
      FROM u JOIN l USING (line_id))
SELECT inspection_id, line_id, n, CAST(round(CAST(v AS DECIMAL(28,10)), 4) AS DOUBLE) AS u,
       CAST(round(CAST(lcl AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl,
       CAST(round(CAST(ubar AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
       CAST(round(CAST(ucl AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl, v > ucl OR v < lcl AS out
FROM j
