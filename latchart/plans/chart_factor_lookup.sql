-- Labelled subgroups with the chart factors of their actual size.
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM gauge_readings),
s AS (SELECT line_id, sample_no, CAST(count(*) AS INTEGER) AS n FROM r
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
f(n, a2, d2, d3, d4) AS (VALUES (2, 1.880, 1.128, 0, 3.267), (3, 1.023, 1.693, 0, 2.575),
    (4, 0.729, 2.059, 0, 2.282), (5, 0.577, 2.326, 0, 2.115), (6, 0.483, 2.534, 0, 2.004),
    (7, 0.419, 2.704, 0.076, 1.924), (8, 0.373, 2.847, 0.136, 1.864),
    (9, 0.337, 2.970, 0.184, 1.816), (10, 0.308, 3.078, 0.223, 1.777)),
c AS (SELECT n, round(sqrt(2.0 / (n - 1)) * exp(lgamma(n / 2.0) - lgamma((n - 1) / 2.0)), 4) AS c4
      FROM range(2, 16) t(n)),
k AS (SELECT n, c4, 3 * sqrt(1 - c4 * c4) / c4 AS k FROM c)
SELECT s.line_id, s.sample_no, s.n, CAST(f.a2 AS DOUBLE) AS a2, CAST(f.d2 AS DOUBLE) AS d2,
       CAST(f.d3 AS DOUBLE) AS d3, CAST(f.d4 AS DOUBLE) AS d4, k.c4,
       round(3 / (k.c4 * sqrt(s.n)), 3) AS a3, CASE WHEN k.k IS NOT NULL THEN round(greatest(0, 1 - k.k), 3) END AS b3,
       round(1 + k.k, 3) AS b4
FROM s LEFT JOIN f ON s.n = f.n LEFT JOIN k ON s.n = k.n
