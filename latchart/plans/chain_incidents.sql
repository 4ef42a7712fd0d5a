-- Neighbouring hours in which at least half of a chain's accesses took more than twice
-- the median of their screen, as one incident each.
WITH clean AS (
    SELECT * FROM page_loads
    WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)
),
medians AS (
    SELECT chain_id, app_id, page_name, page_type, quantile_disc(loading_time, 0.5) AS median
    FROM clean GROUP BY ALL
),
judged AS (
    SELECT chain_id, app_id, page_name, page_type, date_trunc('hour', access_time) AS hour,
           loading_time > 2 * median AS slow, loading_time - median AS lost
    FROM clean JOIN medians USING (chain_id, app_id, page_name, page_type)
),
bad AS (
    SELECT chain_id, hour,
           hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY chain_id ORDER BY hour) AS incident
    FROM judged GROUP BY chain_id, hour
    HAVING count(*) >= 10 AND 2 * count(*) FILTER (WHERE slow) >= count(*)
)
SELECT chain_id, CAST(min(hour) AS TIMESTAMP) AS started_at, CAST(count(DISTINCT hour) AS INTEGER) AS hours,
       count(*) AS rows, count(*) FILTER (WHERE slow) AS slow_rows,
       count(DISTINCT (app_id, page_name, page_type)) FILTER (WHERE slow) AS screens,
       sum(lost) FILTER (WHERE slow) AS lost_s
FROM judged JOIN bad USING (chain_id, hour)
GROUP BY chain_id, incident
