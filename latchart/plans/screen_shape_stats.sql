-- Population skewness and excess kurtosis of loading time per screen over complete rows;
-- a constant series has zero spread and no shape.
WITH clean AS (SELECT * FROM page_loads WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)),
m AS (SELECT chain_id, app_id, page_name, page_type, avg(loading_time) AS a,
             min(loading_time) = max(loading_time) AS flat
      FROM clean GROUP BY ALL),
c AS (
    SELECT chain_id, app_id, page_name, page_type, count(*) AS n, bool_and(flat) AS flat,
           avg(power(loading_time - a, 2)) AS m2, avg(power(loading_time - a, 3)) AS m3,
           avg(power(loading_time - a, 4)) AS m4
    FROM clean JOIN m USING (chain_id, app_id, page_name, page_type) GROUP BY ALL
)
SELECT chain_id, app_id, page_name, page_type, n AS cnt,
       CASE WHEN flat THEN NULL ELSE m3 / power(m2, 1.5) END AS skewness,
       CASE WHEN flat THEN NULL ELSE m4 / (m2 * m2) - 3 END AS kurtosis
FROM c
