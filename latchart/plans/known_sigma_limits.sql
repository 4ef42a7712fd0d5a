-- X-bar, S and R limits from each screen's latest standard with a deviation.
WITH t AS (
    SELECT *, row_number() OVER (PARTITION BY chain_id, app_id, page_type
                                 ORDER BY set_on DESC, target_id DESC) AS r
    FROM screen_targets
),
s AS (SELECT * FROM t WHERE r = 1 AND target_sd IS NOT NULL),
f(n, c4, b5, b6, d2, d1, d2u) AS (VALUES (4, 0.9213, 0, 2.088, 2.059, 0, 4.698),
    (5, 0.9400, 0, 1.964, 2.326, 0, 4.918), (10, 0.9727, 0.276, 1.669, 3.078, 0.687, 5.469)),
j AS (SELECT * FROM s JOIN f ON s.subgroup_size = f.n),
c AS (
    SELECT chain_id, app_id, page_type, target_id, 'xbar' AS chart, subgroup_size,
           target_mean - 3 * target_sd / sqrt(n) AS lcl, target_mean AS cl,
           target_mean + 3 * target_sd / sqrt(n) AS ucl FROM j
    UNION ALL
    SELECT chain_id, app_id, page_type, target_id, 'S', subgroup_size, b5 * target_sd,
           c4 * target_sd, b6 * target_sd FROM j
    UNION ALL
    SELECT chain_id, app_id, page_type, target_id, 'R', subgroup_size, d1 * target_sd,
           d2 * target_sd, d2u * target_sd FROM j
)
SELECT chain_id, app_id, page_type, target_id, chart, subgroup_size AS group_size,
       CAST(round(CAST(lcl AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl,
       CAST(round(CAST(cl AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
       CAST(round(CAST(ucl AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl
FROM c
