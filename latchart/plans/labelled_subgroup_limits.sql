-- Trial X-bar and S limits per line at its most frequent subgroup size.
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM gauge_readings),
s AS (SELECT line_id, sample_no, count(*) AS cnt, avg(value) AS x, stddev_samp(value) AS sd
      FROM r WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
sz AS (SELECT line_id, cnt, count(*) AS k FROM s GROUP BY ALL),
nom AS (SELECT line_id, arg_max(cnt, (k, cnt)) AS n FROM sz GROUP BY ALL),
f(n, a3, b3, b4) AS (VALUES (3, 1.954, 0, 2.568), (4, 1.628, 0, 2.266), (5, 1.427, 0, 2.089),
                           (10, 0.975, 0.284, 1.716)),
l AS (SELECT line_id, count(*) AS subgroups,
             CAST(round(CAST(avg(x) AS DECIMAL(28,10)), 4) AS DOUBLE) AS xbar_cl,
             CAST(round(CAST(avg(sd) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
      FROM s GROUP BY ALL)
SELECT l.line_id, CAST(nom.n AS INTEGER) AS n, l.subgroups,
       CAST(round(CAST(xbar_cl - a3 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS xbar_lcl, xbar_cl,
       CAST(round(CAST(xbar_cl + a3 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS xbar_ucl, sbar,
       CAST(round(CAST(b3 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS s_lcl,
       CAST(round(CAST(b4 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS s_ucl
FROM l JOIN nom USING (line_id) JOIN f ON nom.n = f.n
