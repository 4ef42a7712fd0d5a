-- Trial X-bar limits of each screen for every subgroup size from 2 to 15.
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
factors AS (
    SELECT unnest(range(2, 16)) AS n,
           unnest([2.659, 1.954, 1.628, 1.427, 1.287, 1.182, 1.099, 1.032, 0.975, 0.927, 0.886, 0.850, 0.817, 0.789]) AS a3
),
sub AS (
    SELECT chain_id, app_id, page_name, page_type, n, a3, (rn - 1) // n AS g,
           avg(loading_time) AS x, stddev_samp(loading_time) AS s
    FROM numbered, factors WHERE series_rows >= 100
    GROUP BY ALL
),
trial0 AS (
    SELECT chain_id, app_id, page_name, page_type, n, CAST(a3 AS DOUBLE) AS a3, count(*) AS subgroups,
           CAST(round(CAST(avg(x) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
           CAST(round(CAST(avg(s) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
    FROM sub GROUP BY ALL
),
trial AS (
    SELECT *, CAST(round(CAST(cl + a3 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl,
              CAST(round(CAST(cl - a3 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl
    FROM trial0
)
SELECT chain_id, app_id, page_name, page_type, CAST(n AS INTEGER) AS group_size, subgroups, ucl, cl, lcl,
       count(*) FILTER (WHERE x <= lcl OR x >= ucl) AS out_subgroups
FROM trial JOIN sub USING (chain_id, app_id, page_name, page_type, n)
GROUP BY ALL
