-- Each screen's part in the change of its chain's mean loading time from August to September 2026.
WITH rows_in AS (
    SELECT chain_id, app_id, page_name, page_type, loading_time,
           CAST(access_time AS DATE) > DATE '2026-07-31' AND CAST(access_time AS DATE) <= DATE '2026-08-31' AS in_a,
           CAST(access_time AS DATE) > DATE '2026-08-30' AND CAST(access_time AS DATE) <= DATE '2026-09-30' AS in_b
    FROM page_loads
    WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)
),
chain AS (
    SELECT chain_id, count(*) FILTER (WHERE in_a) AS n_a, count(*) FILTER (WHERE in_b) AS n_b,
           avg(loading_time) FILTER (WHERE in_a) AS m_a, avg(loading_time) FILTER (WHERE in_b) AS m_b
    FROM rows_in GROUP BY chain_id
),
screen AS (
    SELECT chain_id, app_id, page_name, page_type,
           count(*) FILTER (WHERE in_a) AS rows_a, count(*) FILTER (WHERE in_b) AS rows_b,
           avg(loading_time) FILTER (WHERE in_a) AS own_a, avg(loading_time) FILTER (WHERE in_b) AS own_b
    FROM rows_in WHERE in_a OR in_b GROUP BY ALL
),
parts AS (
    SELECT *, coalesce(own_a, own_b) AS mean_a, coalesce(own_b, own_a) AS mean_b, rows_a / n_a AS share_a, rows_b / n_b AS share_b
    FROM screen JOIN chain USING (chain_id) WHERE n_a > 0 AND n_b > 0
)
SELECT chain_id, app_id, page_name, page_type, rows_a, rows_b,
       CAST(round(CAST(mean_a AS DECIMAL(28,10)), 6) AS DOUBLE) AS mean_a,
       CAST(round(CAST(mean_b AS DECIMAL(28,10)), 6) AS DOUBLE) AS mean_b,
       CAST(round(CAST((share_a + share_b) / 2 * (mean_b - mean_a) AS DECIMAL(28,10)), 6) AS DOUBLE) AS speed_effect,
       CAST(round(CAST((share_b - share_a) * ((mean_a + mean_b) / 2 - (m_a + m_b) / 2) AS DECIMAL(28,10)), 6) AS DOUBLE) AS mix_effect
FROM parts
