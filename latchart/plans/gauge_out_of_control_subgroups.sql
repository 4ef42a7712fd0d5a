-- Labelled subgroups with mean on or beyond their line's trial X-bar limits.
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM gauge_readings),
s AS (SELECT line_id, sample_no, count(*) AS cnt, avg(value) AS x, stddev_samp(value) AS sd,
             min(taken_at) AS first_taken
      FROM r WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
sz AS (SELECT line_id, cnt, count(*) AS k FROM s GROUP BY ALL),
nom AS (SELECT line_id, arg_max(cnt, (k, cnt)) AS n FROM sz GROUP BY ALL),
f(n, a3) AS (VALUES (3, 1.954), (4, 1.628), (5, 1.427), (10, 0.975)),
l AS (SELECT line_id, CAST(round(CAST(avg(x) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
             CAST(round(CAST(avg(sd) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
      FROM s GROUP BY ALL),
lim AS (SELECT line_id, CAST(round(CAST(cl - a3 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS xbar_lcl,
               CAST(round(CAST(cl + a3 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS xbar_ucl
        FROM l JOIN nom USING (line_id) JOIN f ON nom.n = f.n)
SELECT s.line_id, s.sample_no, s.cnt AS readings, s.first_taken,
       CAST(round(CAST(s.x AS DECIMAL(28,10)), 4) AS DOUBLE) AS x, lim.xbar_lcl, lim.xbar_ucl
FROM s JOIN lim USING (line_id) WHERE s.x <= lim.xbar_lcl OR s.x >= lim.xbar_ucl
