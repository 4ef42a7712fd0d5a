-- Individuals and moving-range limits per line in (taken_at, reading_id) order.
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM gauge_readings),
v AS (SELECT line_id, value,
             abs(value - lag(value) OVER (PARTITION BY line_id ORDER BY taken_at, reading_id)) AS mr
      FROM r WHERE value IS NOT NULL AND NOT isnan(value)),
l AS (SELECT line_id, count(*) AS readings,
             CAST(round(CAST(avg(value) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
             CAST(round(CAST(avg(mr) AS DECIMAL(28,10)), 4) AS DOUBLE) AS mr_cl
      FROM v GROUP BY ALL)
SELECT line_id, readings,
       CAST(round(CAST(cl - 3 * mr_cl / 1.128 AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl, cl,
       CAST(round(CAST(cl + 3 * mr_cl / 1.128 AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl, mr_cl,
       CAST(round(CAST(3.267 * mr_cl AS DECIMAL(28,10)), 4) AS DOUBLE) AS mr_ucl
FROM l
