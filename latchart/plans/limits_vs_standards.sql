-- Revised X-bar limits of each charted screen beside the limits its standard in force implies.
-- run date = last access day, window of 3 months, subgroups of 5, A3 = 1.427.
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
sub AS (
    SELECT chain_id, app_id, page_name, page_type, (rn - 1) // 5 AS g,
           avg(loading_time) AS x, stddev_samp(loading_time) AS s
    FROM numbered WHERE series_rows >= 100
    GROUP BY chain_id, app_id, page_name, page_type, (rn - 1) // 5
),
trial0 AS (
    SELECT chain_id, app_id, page_name, page_type,
           CAST(round(CAST(avg(x) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
           CAST(round(CAST(avg(s) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
    FROM sub GROUP BY chain_id, app_id, page_name, page_type
),
trial AS (
    SELECT *, CAST(round(CAST(cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl,
              CAST(round(CAST(cl - 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl
    FROM trial0
),
rev0 AS (
    SELECT t.chain_id, t.app_id, t.page_name, t.page_type,
           CAST(round(CAST(avg(s.x) FILTER (WHERE s.x > t.lcl AND s.x < t.ucl) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl,
           CAST(round(CAST(avg(s.s) FILTER (WHERE s.x > t.lcl AND s.x < t.ucl) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar
    FROM sub s JOIN trial t USING (chain_id, app_id, page_name, page_type)
    GROUP BY t.chain_id, t.app_id, t.page_name, t.page_type
),
rev AS (
    SELECT *, CAST(round(CAST(cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl,
              CAST(round(CAST(cl - 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl
    FROM rev0
)
, std AS (
    SELECT st.*, row_number() OVER (PARTITION BY chain_id, app_id, page_type
                                    ORDER BY set_on DESC, target_id DESC) AS r
    FROM screen_targets st, params WHERE st.set_on <= params.as_of
)
SELECT rev.chain_id, rev.app_id, rev.page_name, rev.page_type, std.target_id,
       rev.lcl AS rev_lcl, rev.cl AS rev_cl, rev.ucl AS rev_ucl,
       CAST(round(CAST(std.target_mean - 3 * std.target_sd / sqrt(5) AS DECIMAL(28,10)), 4) AS DOUBLE) AS std_lcl, std.target_mean AS std_cl,
       CAST(round(CAST(std.target_mean + 3 * std.target_sd / sqrt(5) AS DECIMAL(28,10)), 4) AS DOUBLE) AS std_ucl,
       rev.lcl >= CAST(round(CAST(std.target_mean - 3 * std.target_sd / sqrt(5) AS DECIMAL(28,10)), 4) AS DOUBLE)
         AND rev.ucl <= CAST(round(CAST(std.target_mean + 3 * std.target_sd / sqrt(5) AS DECIMAL(28,10)), 4) AS DOUBLE) AS fits
FROM rev JOIN std ON rev.chain_id = std.chain_id AND rev.app_id = std.app_id
  AND rev.page_type = std.page_type
WHERE std.r = 1 AND std.target_sd IS NOT NULL
