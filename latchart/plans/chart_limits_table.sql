-- Limits table rows of every chart per screen: X-bar trial ('D') and once revised ('M'),
-- S and R trial; last access day, 3 months, subgroups of 5 (A3 = 1.427, B3 = 0, B4 = 2.089,
-- D3 = 0, D4 = 2.115).
WITH params AS (
    SELECT max(CAST(access_time AS DATE)) AS as_of FROM page_loads
),
clean AS (
    SELECT p.* FROM page_loads p, params
    WHERE CAST(p.access_time AS DATE) > CAST(params.as_of - INTERVAL 3 MONTH AS DATE)
      AND CAST(p.access_time AS DATE) <= params.as_of
      AND access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)
),
numbered AS (
    SELECT chain_id, app_id, page_name, page_type, loading_time,
           row_number() OVER (PARTITION BY chain_id, app_id, page_name, page_type
                              ORDER BY access_time, loading_time) AS rn,
           count(*) OVER (PARTITION BY chain_id, app_id, page_name, page_type) AS series_rows
    FROM clean
),
sub AS (
    SELECT chain_id, app_id, page_name, page_type, (rn - 1) // 5 AS g,
           avg(loading_time) AS x, stddev_samp(loading_time) AS s,
           CASE WHEN count(*) > 1 THEN max(loading_time) - min(loading_time) END AS r
    FROM numbered WHERE series_rows >= 100
    GROUP BY chain_id, app_id, page_name, page_type, (rn - 1) // 5
),
trial0 AS (
    SELECT chain_id, app_id, page_name, page_type,
           CAST(round(CAST(avg(x) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
           CAST(round(CAST(avg(s) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
    FROM sub GROUP BY chain_id, app_id, page_name, page_type
),
trial AS (
    SELECT *, CAST(round(CAST(cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl,
              CAST(round(CAST(cl - 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl
    FROM trial0
),
rev0 AS (
    SELECT t.chain_id, t.app_id, t.page_name, t.page_type,
           CAST(round(CAST(avg(s.x) FILTER (WHERE s.x > t.lcl AND s.x < t.ucl) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
           CAST(round(CAST(avg(s.s) FILTER (WHERE s.x > t.lcl AND s.x < t.ucl) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
    FROM sub s JOIN trial t USING (chain_id, app_id, page_name, page_type)
    GROUP BY t.chain_id, t.app_id, t.page_name, t.page_type
),
rev AS (
    SELECT *, CAST(round(CAST(cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl,
              CAST(round(CAST(cl - 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl
    FROM rev0
),
spread AS (
    SELECT chain_id, app_id, page_name, page_type,
           CAST(round(CAST(avg(s) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar,
           CAST(round(CAST(avg(r) AS DECIMAL(28,10)), 4) AS DOUBLE) AS rbar
    FROM sub GROUP BY chain_id, app_id, page_name, page_type
)
SELECT (SELECT as_of FROM params) AS aggr_dt, chain_id, app_id, page_name, page_type,
       'D' AS qcc_tp, 'X' AS use_tp, ucl, cl, lcl, CAST(5 AS INTEGER) AS group_size
FROM trial
UNION ALL
SELECT (SELECT as_of FROM params), chain_id, app_id, page_name, page_type,
       'M', 'X', ucl, cl, lcl, CAST(5 AS INTEGER)
FROM rev
UNION ALL
SELECT (SELECT as_of FROM params), chain_id, app_id, page_name, page_type,
       'D', 'S', CAST(round(CAST(2.089 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE), sbar,
       CAST(round(CAST(0 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE), CAST(5 AS INTEGER)
FROM spread
UNION ALL
SELECT (SELECT as_of FROM params), chain_id, app_id, page_name, page_type,
       'D', 'R', CAST(round(CAST(2.115 * rbar AS DECIMAL(28,10)), 4) AS DOUBLE), rbar,
       CAST(round(CAST(0 * rbar AS DECIMAL(28,10)), 4) AS DOUBLE), CAST(5 AS INTEGER)
FROM spread
