-- Process deviation per screen from ranges (d2 = 2.326) and deviations (c4 = 0.9400).
WITH params AS (SELECT max(CAST(access_time AS DATE)) AS as_of FROM page_loads),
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
    SELECT *, row_number() OVER (PARTITION BY chain_id, app_id, page_name, page_type
                                 ORDER BY access_time, loading_time) AS rn,
           count(*) OVER (PARTITION BY chain_id, app_id, page_name, page_type) AS series_rows
    FROM clean
),
sub AS (
    SELECT chain_id, app_id, page_name, page_type, CAST((rn - 1) // 5 AS INTEGER) AS group_idx,
           CAST(count(*) AS INTEGER) AS n_rows, min(access_time) AS first_access,
           max(access_time) AS last_access, avg(loading_time) AS x, sum(loading_time) AS sx,
           stddev_samp(loading_time) AS s,
           CASE WHEN count(*) > 1 THEN max(loading_time) - min(loading_time) END AS r
    FROM numbered WHERE series_rows >= 100
    GROUP BY chain_id, app_id, page_name, page_type, (rn - 1) // 5
),
trial0 AS (
    SELECT chain_id, app_id, page_name, page_type, count(*) AS subgroups,
           CAST(round(CAST(avg(x) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl, CAST(round(CAST(avg(s) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
    FROM sub GROUP BY ALL
),
trial AS (
    SELECT *, CAST(round(CAST(cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl, CAST(round(CAST(cl - 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl FROM trial0
),
k AS (SELECT chain_id, app_id, page_name, page_type, CAST(round(CAST(avg(r) AS DECIMAL(28,10)), 4) AS DOUBLE) AS rbar, CAST(round(CAST(avg(s) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
      FROM sub GROUP BY ALL)
SELECT chain_id, app_id, page_name, page_type, rbar, sbar, CAST(round(CAST(rbar / 2.326 AS DECIMAL(28,10)), 4) AS DOUBLE) AS sigma_r,
       CAST(round(CAST(sbar / 0.9400 AS DECIMAL(28,10)), 4) AS DOUBLE) AS sigma_s
FROM k
