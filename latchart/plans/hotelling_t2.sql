-- Hotelling T-squared of (loading_time, rendering_time) per screen with 100 complete rows;
-- a constant measure or perfectly correlated measures make the covariance singular.
WITH clean AS (SELECT * FROM page_loads WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)),
m AS (
    SELECT chain_id, app_id, page_name, page_type, count(*) AS rows,
           avg(loading_time) AS mx, avg(rendering_time) AS my, var_samp(loading_time) AS vx,
           var_samp(rendering_time) AS vy, covar_samp(loading_time, rendering_time) AS cxy
    FROM clean GROUP BY ALL HAVING count(*) >= 100
),
ms AS (
    SELECT *, vx <= 1e-20 * greatest(mx * mx, 1e-300) OR vy <= 1e-20 * greatest(my * my, 1e-300)
              OR vx * vy - cxy * cxy <= 1e-12 * vx * vy AS singular
    FROM m
),
t AS (
    SELECT chain_id, app_id, page_name, page_type, m.rows, m.singular,
           (vy * (loading_time - mx) * (loading_time - mx)
            - 2 * cxy * (loading_time - mx) * (rendering_time - my)
            + vx * (rendering_time - my) * (rendering_time - my)) / (vx * vy - cxy * cxy) AS t2
    FROM clean JOIN ms m USING (chain_id, app_id, page_name, page_type)
)
SELECT chain_id, app_id, page_name, page_type, max(rows) AS rows,
       CASE WHEN bool_or(singular) THEN NULL ELSE count(*) FILTER (WHERE t2 > 11.8290) END AS signals,
       CASE WHEN bool_or(singular) THEN NULL ELSE CAST(round(CAST(max(t2) AS DECIMAL(28,10)), 4) AS DOUBLE) END AS max_t2
FROM t GROUP BY ALL
