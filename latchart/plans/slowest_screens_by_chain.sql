-- Ten slowest screens per chain by mean loading time among screens with 100 complete rows.
WITH s AS (
    SELECT chain_id, app_id, page_name, page_type, count(*) AS cnt, avg(loading_time) AS m
    FROM page_loads WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time) GROUP BY ALL HAVING count(*) >= 100
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY chain_id ORDER BY m DESC,
        app_id, page_name, page_type) AS rank FROM s
)
SELECT chain_id, CAST(rank AS INTEGER) AS rank, app_id, page_name, page_type, cnt,
       CAST(round(CAST(m AS DECIMAL(28,10)), 4) AS DOUBLE) AS mean_v
FROM r WHERE rank <= 10
