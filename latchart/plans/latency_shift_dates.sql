-- The split of each screen's subgroups with the most one-sided comparison of earlier and later means,
-- by comparing all pairs of subgroups.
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
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY chain_id, app_id, page_name, page_type
                                 ORDER BY access_time, loading_time) AS rn,
           count(*) OVER (PARTITION BY chain_id, app_id, page_name, page_type) AS series_rows
    FROM clean
),
sub AS (
    SELECT chain_id, app_id, page_name, page_type, CAST((rn - 1) // 5 AS INTEGER) AS group_idx,
           min(access_time) AS first_access, CAST(round(CAST(avg(loading_time) AS DECIMAL(28,10)), 4) AS DOUBLE) AS x
    FROM numbered WHERE series_rows >= 100
    GROUP BY chain_id, app_id, page_name, page_type, (rn - 1) // 5
),
balance AS (
    SELECT a.chain_id, a.app_id, a.page_name, a.page_type, a.group_idx, count(*) AS m, sum(sign(b.x - a.x)) AS g
    FROM sub a JOIN sub b USING (chain_id, app_id, page_name, page_type) GROUP BY ALL
),
scores AS (
    SELECT chain_id, app_id, page_name, page_type, m, group_idx + 1 AS t,
           CAST(sum(g) OVER (PARTITION BY chain_id, app_id, page_name, page_type ORDER BY group_idx) AS BIGINT) AS score
    FROM balance
),
best AS (
    SELECT * FROM scores WHERE score <> 0
    QUALIFY row_number() OVER (PARTITION BY chain_id, app_id, page_name, page_type ORDER BY abs(score) DESC, t) = 1
)
SELECT chain_id, app_id, page_name, page_type, m AS subgroups,
       min(first_access) FILTER (WHERE group_idx = t) AS shifted_at, score,
       CAST(round(CAST(least(1, 2 * exp(-6.0::DOUBLE * score * score / (m::DOUBLE ^ 3 + m::DOUBLE ^ 2))) AS DECIMAL(28,10)), 4) AS DOUBLE) AS p,
       quantile_disc(x, 0.5) FILTER (WHERE group_idx < t) AS before_x,
       quantile_disc(x, 0.5) FILTER (WHERE group_idx >= t) AS after_x
FROM best JOIN sub USING (chain_id, app_id, page_name, page_type)
GROUP BY chain_id, app_id, page_name, page_type, m, score
