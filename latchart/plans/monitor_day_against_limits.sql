-- The last access day's subgroups judged against revised limits from the 3 months before it.
WITH params AS (SELECT max(CAST(access_time AS DATE)) AS d FROM page_loads),
hist AS (
    SELECT p.* FROM page_loads p, params
    WHERE CAST(p.access_time AS DATE) > CAST((params.d - 1) - INTERVAL 3 MONTH AS DATE)
      AND CAST(p.access_time AS DATE) <= params.d - 1 AND access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)
),
hn AS (
    SELECT *, row_number() OVER (PARTITION BY chain_id, app_id, page_name, page_type
                                 ORDER BY access_time, loading_time) AS rn,
           count(*) OVER (PARTITION BY chain_id, app_id, page_name, page_type) AS series_rows
    FROM hist
),
hs AS (
    SELECT chain_id, app_id, page_name, page_type, avg(loading_time) AS x,
           stddev_samp(loading_time) AS s
    FROM hn WHERE series_rows >= 100
    GROUP BY chain_id, app_id, page_name, page_type, (rn - 1) // 5
),
trial AS (
    SELECT *, CAST(round(CAST(cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl, CAST(round(CAST(cl - 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl FROM (
        SELECT chain_id, app_id, page_name, page_type, CAST(round(CAST(avg(x) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
               CAST(round(CAST(avg(s) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar FROM hs GROUP BY ALL)
),
rev AS (
    SELECT *, CAST(round(CAST(cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl, CAST(round(CAST(cl - 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl FROM (
        SELECT chain_id, app_id, page_name, page_type,
               CAST(round(CAST(avg(s.x) FILTER (WHERE s.x > t.lcl AND s.x < t.ucl) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
               CAST(round(CAST(avg(s.s) FILTER (WHERE s.x > t.lcl AND s.x < t.ucl) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
        FROM hs s JOIN trial t USING (chain_id, app_id, page_name, page_type) GROUP BY ALL)
    WHERE cl IS NOT NULL AND sbar IS NOT NULL
),
today AS (
    SELECT p.*, row_number() OVER (PARTITION BY chain_id, app_id, page_name, page_type
                                   ORDER BY access_time, loading_time) AS rn
    FROM page_loads p, params WHERE CAST(p.access_time AS DATE) = params.d AND access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)
),
ts AS (
    SELECT chain_id, app_id, page_name, page_type, CAST((rn - 1) // 5 AS INTEGER) AS group_idx,
           CAST(count(*) AS INTEGER) AS n_rows, min(access_time) AS first_access,
           avg(loading_time) AS x
    FROM today GROUP BY chain_id, app_id, page_name, page_type, (rn - 1) // 5
)
SELECT chain_id, app_id, page_name, page_type, group_idx, n_rows, first_access,
       CAST(round(CAST(ts.x AS DECIMAL(28,10)), 4) AS DOUBLE) AS x, r.lcl, r.cl, r.ucl, ts.x <= r.lcl OR ts.x >= r.ucl AS out
FROM ts JOIN rev r USING (chain_id, app_id, page_name, page_type)
