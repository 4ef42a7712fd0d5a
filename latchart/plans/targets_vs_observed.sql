-- Standards in force on the last access day against 3 months of observed loading time.
WITH params AS (SELECT max(CAST(access_time AS DATE)) AS as_of FROM page_loads),
t AS (
    SELECT st.*, row_number() OVER (PARTITION BY chain_id, app_id, page_type
                                    ORDER BY set_on DESC, target_id DESC) AS r
    FROM screen_targets st, params WHERE st.set_on <= params.as_of
),
s AS (SELECT * FROM t WHERE r = 1 AND target_sd IS NOT NULL),
clean AS (
    SELECT p.* FROM page_loads p, params
    WHERE CAST(p.access_time AS DATE) > CAST(params.as_of - INTERVAL 3 MONTH AS DATE)
      AND CAST(p.access_time AS DATE) <= params.as_of AND access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)
),
o AS (SELECT chain_id, app_id, page_type, count(*) AS cnt, avg(loading_time) AS m,
             stddev_samp(loading_time) AS sd FROM clean GROUP BY ALL)
SELECT s.chain_id, s.app_id, s.page_type, s.target_id, s.target_mean, s.target_sd,
       coalesce(o.cnt, 0) AS cnt, CAST(round(CAST(o.m AS DECIMAL(28,10)), 4) AS DOUBLE) AS obs_mean,
       CAST(round(CAST(o.sd AS DECIMAL(28,10)), 4) AS DOUBLE) AS obs_sd,
       CAST(round(CAST((o.m - s.target_mean) / s.target_sd AS DECIMAL(28,10)), 4) AS DOUBLE) AS shift
FROM s LEFT JOIN o USING (chain_id, app_id, page_type)
