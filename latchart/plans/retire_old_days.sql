-- Daily loading-time summaries of each screen for all days up to one month before 2026-09-30.
SELECT CAST(access_time AS DATE) AS log_date, chain_id, app_id, page_name, page_type,
       count(*) AS cnt, sum(loading_time) AS sum_v, sum(loading_time * loading_time) AS sumsq_v,
       min(loading_time) AS min_v, max(loading_time) AS max_v
FROM page_loads
WHERE CAST(access_time AS DATE) <= DATE '2026-08-30'
  AND chain_id IS NOT NULL AND app_id IS NOT NULL AND page_name IS NOT NULL AND page_type IS NOT NULL
  AND total_time IS NOT NULL AND loading_time IS NOT NULL AND rendering_time IS NOT NULL
  AND user_id IS NOT NULL AND user_ip IS NOT NULL AND browser_type IS NOT NULL
  AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)
GROUP BY ALL
