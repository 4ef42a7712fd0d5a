-- Hourly loading-time figures per screen, counting rows received by the hour's end plus two hours.
SELECT date_trunc('hour', access_time) AS window_start, chain_id, app_id, page_name, page_type,
       count(*) AS rows,
       CAST(round(CAST(avg(loading_time) AS DECIMAL(28,10)), 4) AS DOUBLE) AS mean_loading,
       max(loading_time) AS max_loading
FROM page_loads
WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time) AND received_at <= date_trunc('hour', access_time) + INTERVAL 3 HOUR
GROUP BY ALL
