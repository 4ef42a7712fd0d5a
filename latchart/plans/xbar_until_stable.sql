-- X-bar limits revised repeatedly until no kept subgroup falls outside (A3 = 1.427).
WITH RECURSIVE params AS (SELECT max(CAST(access_time AS DATE)) AS as_of FROM page_loads),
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
           CAST(count(*) AS INTEGER) AS n_rows, min(access_time) AS first_access,
           max(access_time) AS last_access, avg(loading_time) AS x, sum(loading_time) AS sx,
           stddev_samp(loading_time) AS s,
           CASE WHEN count(*) > 1 THEN max(loading_time) - min(loading_time) END AS r
    FROM numbered WHERE series_rows >= 100
    GROUP BY chain_id, app_id, page_name, page_type, (rn - 1) // 5
),
trial AS (
    SELECT *, CAST(round(CAST(cl + 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS ucl, CAST(round(CAST(cl - 1.427 * sbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS lcl FROM (
        SELECT chain_id, app_id, page_name, page_type, count(*) AS kept,
               CAST(round(CAST(avg(x) AS DECIMAL(28,10)), 4) AS DOUBLE) AS cl, CAST(round(CAST(avg(s) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sbar FROM sub GROUP BY ALL)
),
it AS (
    SELECT chain_id, app_id, page_name, page_type, 0 AS rounds, kept, ucl, cl, lcl,
           CAST('-inf' AS DOUBLE) AS lo, CAST('inf' AS DOUBLE) AS hi, ucl IS NULL AS done
    FROM trial
    UNION ALL
    SELECT chain_id, app_id, page_name, page_type,
           CASE WHEN changed THEN rounds + 1 ELSE rounds END,
           CASE WHEN changed THEN nkept ELSE kept END,
           CASE WHEN changed THEN nucl ELSE ucl END,
           CASE WHEN changed THEN ncl ELSE cl END,
           CASE WHEN changed THEN nlcl ELSE lcl END,
           CASE WHEN changed THEN nlo ELSE lo END,
           CASE WHEN changed THEN nhi ELSE hi END,
           NOT changed OR nucl IS NULL OR nlcl IS NULL
    FROM (
        SELECT i.*, n.nlo, n.nhi, n.nkept, n.ncl,
               CAST(round(CAST(n.ncl + 1.427 * n.nsbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS nucl, CAST(round(CAST(n.ncl - 1.427 * n.nsbar AS DECIMAL(28,10)), 4) AS DOUBLE) AS nlcl,
               n.nkept <> i.kept AS changed
        FROM it i JOIN (
            SELECT i2.chain_id, i2.app_id, i2.page_name, i2.page_type,
                   greatest(i2.lo, i2.lcl) AS nlo, least(i2.hi, i2.ucl) AS nhi,
                   count(*) FILTER (WHERE s.x > greatest(i2.lo, i2.lcl) AND s.x < least(i2.hi, i2.ucl)) AS nkept,
                   CAST(round(CAST(avg(s.x) FILTER (WHERE s.x > greatest(i2.lo, i2.lcl) AND s.x < least(i2.hi, i2.ucl)) AS DECIMAL(28,10)), 4) AS DOUBLE) AS ncl,
                   CAST(round(CAST(avg(s.s) FILTER (WHERE s.x > greatest(i2.lo, i2.lcl) AND s.x < least(i2.hi, i2.ucl)) AS DECIMAL(28,10)), 4) AS DOUBLE) AS nsbar
            FROM it i2 JOIN sub s USING (chain_id, app_id, page_name, page_type)
            WHERE NOT i2.done
            GROUP BY ALL
        ) n USING (chain_id, app_id, page_name, page_type)
        WHERE NOT i.done
    )
)
SELECT chain_id, app_id, page_name, page_type, CAST(rounds AS INTEGER) AS rounds,
       CAST(kept AS BIGINT) AS kept, ucl, cl, lcl
FROM it WHERE done
