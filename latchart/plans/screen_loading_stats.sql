-- Loading-time statistics per screen over the 3-month window ending on the last access day.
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
)
SELECT (SELECT as_of FROM params) AS aggr_dt, chain_id, app_id, page_name, page_type,
       'M' AS stat_tp, 'A' AS fact, count(*) AS cnt,
       CAST(round(CAST(avg(loading_time) AS DECIMAL(28,10)), 4) AS DOUBLE) AS mean_v,
       CAST(round(CAST(stddev_samp(loading_time) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sd_v,
       CAST(round(CAST(var_samp(loading_time) AS DECIMAL(28,10)), 4) AS DOUBLE) AS var_v,
       min(loading_time) AS min_v, max(loading_time) AS max_v,
       quantile_disc(loading_time, 0.5) AS medi_v,
       quantile_disc(loading_time, 0.25) AS q1_v,
       quantile_disc(loading_time, 0.75) AS q3_v
FROM clean GROUP BY chain_id, app_id, page_name, page_type
