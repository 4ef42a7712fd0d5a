-- Repeated rows per access day; NULL equals NULL and NaN equals NaN.
WITH d AS (SELECT CAST(access_time AS DATE) AS day, count(*) AS rows FROM page_loads GROUP BY 1),
f AS (SELECT day, count(*) AS distinct_rows FROM (
        SELECT DISTINCT CAST(access_time AS DATE) AS day, * FROM page_loads) GROUP BY 1),
a AS (SELECT day, count(*) AS distinct_accesses FROM (
        SELECT DISTINCT CAST(access_time AS DATE) AS day, access_time, chain_id, app_id,
               page_name, page_type, total_time, loading_time, rendering_time, user_id,
               user_ip, browser_type FROM page_loads) GROUP BY 1)
SELECT day, rows, distinct_rows, distinct_accesses, rows - distinct_rows AS exact_copies,
       distinct_rows - distinct_accesses AS redeliveries
FROM d JOIN f USING (day) JOIN a USING (day)
