-- Limits table for each of the last seven access days (run date D over rows up to D).
WITH last AS (SELECT max(CAST(access_time AS DATE)) AS d FROM page_loads),
runs AS (SELECT CAST(d - INTERVAL (i) DAY AS DATE) AS as_of FROM last, range(0, 7) t(i)),
clean AS (
    SELECT r.as_of, p.* FROM page_loads p JOIN runs r
      ON CAST(p.access_time AS DATE) > CAST(r.as_of - INTERVAL 3 MONTH AS DATE)
     AND CAST(p.access_time AS DATE) <= r.as_of
    WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY as_of, chain_id, app_id, page_name, page_type
                                 ORDER BY access_time, loading_time) AS rn,
           count(*) OVER (PARTITION BY as_of, chain_id, app_id, page_name, page_type) AS series_rows
    FROM clean
),
sub AS (
    SELECT as_of, chain_id, app_id, page_name, page_type, avg(loading_time) AS x,
           stddev_samp(loading_time) AS s
    FROM numbered WHERE series_rows >= 100
    GROUP BY as_of, chain_id, app_id, page_name, page_type, (rn - 1) // 5
),
trial AS (
    SELECT *, CAST(round(CAST(cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl, CAST(round(CAST(cl - 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl FROM (
        SELECT as_of, chain_id, app_id, page_name, page_type, CAST(round(CAST(avg(x) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
               CAST(round(CAST(avg(s) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar FROM sub GROUP BY ALL)
),
rev AS (
    SELECT *, CAST(round(CAST(cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl, CAST(round(CAST(cl - 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl FROM (
        SELECT as_of, chain_id, app_id, page_name, page_type,
               CAST(round(CAST(avg(s.x) FILTER (WHERE s.x > t.lcl AND s.x < t.ucl) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
               CAST(round(CAST(avg(s.s) FILTER (WHERE s.x > t.lcl AND s.x < t.ucl) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
        FROM sub s JOIN trial t USING (as_of, chain_id, app_id, page_name, page_type)
        GROUP BY ALL)
)
SELECT as_of AS aggr_dt, chain_id, app_id, page_name, page_type, 'D' AS qcc_tp, 'X' AS use_tp,
       ucl, cl, lcl, CAST(5 AS INTEGER) AS group_size FROM trial
UNION ALL
SELECT as_of, chain_id, app_id, page_name, page_type, 'M', 'X', ucl, cl, lcl, CAST(5 AS INTEGER)
FROM rev
