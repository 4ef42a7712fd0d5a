-- Trial X-bar and S limits per line, one subgroup per row of up to five values.
WITH v AS (
    SELECT sample_id, line_id, x FROM wide_samples
    UNPIVOT (x FOR col IN (x1, x2, x3, x4, x5))
    WHERE x IS NOT NULL AND NOT isnan(x)
),
s AS (SELECT sample_id, line_id, avg(x) AS xm, stddev_samp(x) AS sd FROM v GROUP BY ALL),
l AS (SELECT line_id, count(*) AS subgroups,
             CAST(round(CAST(avg(xm) AS DECIMAL(28,10)), 4) AS DOUBLE) AS xbar_cl,
             CAST(round(CAST(avg(sd) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
      FROM s GROUP BY ALL)
SELECT line_id, subgroups,
       CAST(round(CAST(xbar_cl - 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS xbar_lcl, xbar_cl,
       CAST(round(CAST(xbar_cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS xbar_ucl, sbar,
       0.0 AS s_lcl, CAST(round(CAST(2.089 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS s_ucl
FROM l
