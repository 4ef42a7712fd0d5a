-- Number-defective limits for lines with one fixed sample size.
WITH u AS (SELECT * FROM lot_inspections
           WHERE units_inspected IS NOT NULL AND defectives IS NOT NULL AND NOT isnan(units_inspected)
             AND units_inspected >= 1 AND units_inspected = floor(units_inspected)
             AND defectives >= 0 AND defectives <= units_inspected),
l AS (SELECT line_id, min(units_inspected) AS n, count(*) AS lots,
             sum(defectives) / sum(units_inspected) AS pbar
      FROM u GROUP BY ALL HAVING min(units_inspected) = max(units_inspected)),
k AS (SELECT *, n * pbar AS cl, n * pbar + 3 * sqrt(n * pbar * (1 - pbar)) AS ucl,
             greatest(0, n * pbar - 3 * sqrt(n * pbar * (1 - pbar))) AS lcl FROM l)
SELECT k.line_id, k.n, k.lots, CAST(round(CAST(k.lcl AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl,
       CAST(round(CAST(k.cl AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
       CAST(round(CAST(k.ucl AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl,
       (SELECT count(*) FROM u WHERE u.line_id = k.line_id
          AND (u.defectives > k.ucl OR u.defectives < k.lcl)) AS out_lots
FROM k
