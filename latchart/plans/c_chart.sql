-- Defect-count limits for lines with a constant inspection unit.
WITH u AS (SELECT * FROM lot_inspections
           WHERE defects IS NOT NULL AND defects >= 0 AND units_inspected IS NOT NULL
             AND NOT isnan(units_inspected)),
l AS (SELECT line_id, count(*) AS lots, avg(defects) AS cbar
      FROM u GROUP BY ALL HAVING min(units_inspected) = max(units_inspected)),
k AS (SELECT *, cbar + 3 * sqrt(cbar) AS ucl, greatest(0, cbar - 3 * sqrt(cbar)) AS lcl FROM l)
SELECT k.line_id, k.lots, CAST(round(CAST(k.lcl AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl,
       CAST(round(CAST(k.cbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
       CAST(round(CAST(k.ucl AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl,
       (SELECT count(*) FROM u WHERE u.line_id = k.line_id
          AND (u.defects > k.ucl OR u.defects < k.lcl)) AS out_lots
FROM k
