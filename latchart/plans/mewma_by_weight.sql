-- MEWMA of (loading_time, rendering_time) per screen for nine smoothing weights, computed row by
-- row with a recursive query in access order.
WITH RECURSIVE weights(w, h) AS (VALUES
    (0.1::DOUBLE, 8.6336::DOUBLE), (0.2, 9.6476), (0.3, 10.0830), (0.4, 10.3114), (0.5, 10.4405),
    (0.6, 10.5152), (0.7, 10.5581), (0.8, 10.5816), (0.9, 10.5932)
),
clean AS (SELECT * FROM page_loads WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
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
base AS (
    SELECT chain_id, app_id, page_name, page_type, access_time,
           loading_time - mx AS dx, rendering_time - my AS dy,
           row_number() OVER (PARTITION BY chain_id, app_id, page_name, page_type
                              ORDER BY access_time, loading_time, rendering_time) AS rn
    FROM clean JOIN ms m USING (chain_id, app_id, page_name, page_type)
),
z AS (
    SELECT chain_id, app_id, page_name, page_type, rn, access_time, w, h, w * dx AS zx, w * dy AS zy
    FROM base, weights WHERE rn = 1
    UNION ALL
    SELECT b.chain_id, b.app_id, b.page_name, b.page_type, b.rn, b.access_time, w, h,
           w * b.dx + (1 - w) * z.zx, w * b.dy + (1 - w) * z.zy
    FROM z JOIN base b ON b.chain_id = z.chain_id AND b.app_id = z.app_id
      AND b.page_name = z.page_name AND b.page_type = z.page_type AND b.rn = z.rn + 1
),
t AS (
    SELECT z.*, m.rows, m.singular,
           (vy * zx * zx - 2 * cxy * zx * zy + vx * zy * zy)
             / ((vx * vy - cxy * cxy) * (w / (2 - w))) AS t2
    FROM z JOIN ms m USING (chain_id, app_id, page_name, page_type)
)
SELECT chain_id, app_id, page_name, page_type, CAST(w AS DECIMAL(2,1)) AS weight, h, max(rows) AS rows,
       CASE WHEN bool_or(singular) THEN NULL ELSE count(*) FILTER (WHERE t2 > h) END AS signals,
       CASE WHEN bool_or(singular) THEN NULL ELSE min(access_time) FILTER (WHERE t2 > h) END AS first_signal_at,
       CASE WHEN bool_or(singular) THEN NULL ELSE CAST(round(CAST(max(t2) AS DECIMAL(28,10)), 4) AS DOUBLE) END AS max_t2
FROM t GROUP BY ALL
