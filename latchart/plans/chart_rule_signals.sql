-- Subgroups that fulfil a run rule against the revised X-bar limits: distances from the
-- centre in thirds of the distance to the limit, judged with up to seven earlier subgroups.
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
),
judged AS (
    SELECT s.chain_id, s.app_id, s.page_name, s.page_type, CAST(s.g AS INTEGER) AS group_idx,
           CAST(round(CAST(s.x AS DECIMAL(28,10)), 4) AS DOUBLE) AS x, r.cl, r.ucl
    FROM sub s JOIN rev r USING (chain_id, app_id, page_name, page_type)
    WHERE r.ucl > r.cl
),
scaled AS (
    SELECT *, CAST(round(CAST(3 * (x - cl) / (ucl - cl) AS DECIMAL(28,10)), 4) AS DOUBLE) AS u FROM judged
),
ruled AS (
    SELECT chain_id, app_id, page_name, page_type, group_idx, x,
           CASE WHEN u > 0 THEN 'high' ELSE 'low' END AS side,
           abs(u) >= 3 AS rule1,
           (u > 2 AND count(*) FILTER (WHERE u > 2) OVER last3 >= 2)
             OR (u < -2 AND count(*) FILTER (WHERE u < -2) OVER last3 >= 2) AS rule2,
           (u > 1 AND count(*) FILTER (WHERE u > 1) OVER last5 >= 4)
             OR (u < -1 AND count(*) FILTER (WHERE u < -1) OVER last5 >= 4) AS rule3,
           count(*) FILTER (WHERE u > 0) OVER last8 = 8 OR count(*) FILTER (WHERE u < 0) OVER last8 = 8 AS rule4
    FROM scaled
    WINDOW last3 AS (PARTITION BY chain_id, app_id, page_name, page_type ORDER BY group_idx ROWS 2 PRECEDING),
           last5 AS (PARTITION BY chain_id, app_id, page_name, page_type ORDER BY group_idx ROWS 4 PRECEDING),
           last8 AS (PARTITION BY chain_id, app_id, page_name, page_type ORDER BY group_idx ROWS 7 PRECEDING)
)
SELECT * FROM ruled WHERE rule1 OR rule2 OR rule3 OR rule4
