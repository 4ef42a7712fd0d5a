-- Trial X-bar limits at 2026-08-31 and 2026-09-30 (1-month windows) and their change.
WITH runs(tag, as_of) AS (VALUES ('a', DATE '2026-08-31'), ('b', DATE '2026-09-30')),
clean AS (
    SELECT r.tag, p.* FROM page_loads p JOIN runs r
      ON CAST(p.access_time AS DATE) > CAST(r.as_of - INTERVAL 1 MONTH AS DATE)
     AND CAST(p.access_time AS DATE) <= r.as_of
    WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY tag, chain_id, app_id, page_name, page_type
                                 ORDER BY access_time, loading_time) AS rn,
           count(*) OVER (PARTITION BY tag, chain_id, app_id, page_name, page_type) AS series_rows
    FROM clean
),
sub AS (
    SELECT tag, chain_id, app_id, page_name, page_type, avg(loading_time) AS x,
           stddev_samp(loading_time) AS s
    FROM numbered WHERE series_rows >= 100
    GROUP BY tag, chain_id, app_id, page_name, page_type, (rn - 1) // 5
),
trial AS (
    SELECT *, CAST(round(CAST(cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl FROM (
        SELECT tag, chain_id, app_id, page_name, page_type, CAST(round(CAST(avg(x) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
               CAST(round(CAST(avg(s) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar FROM sub GROUP BY ALL)
)
SELECT a.chain_id, a.app_id, a.page_name, a.page_type, a.cl AS cl_a, a.ucl AS ucl_a,
       b.cl AS cl_b, b.ucl AS ucl_b, CAST(round(CAST(b.cl - a.cl AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl_change,
       CAST(round(CAST((b.ucl - b.cl) - (a.ucl - a.cl) AS DECIMAL(28,10)), 4) AS DOUBLE) AS width_change
FROM trial a JOIN trial b USING (chain_id, app_id, page_name, page_type)
WHERE a.tag = 'a' AND b.tag = 'b'
