-- First and last access of each fully keyed screen and whether the registry knows it.
WITH u AS (
    SELECT chain_id, app_id, page_name, page_type, min(access_time) AS first_access,
           max(access_time) AS last_access, count(*) AS rows
    FROM page_loads
    WHERE chain_id IS NOT NULL AND app_id IS NOT NULL AND page_name IS NOT NULL
      AND page_type IS NOT NULL
    GROUP BY ALL
)
SELECT u.*, EXISTS (SELECT 1 FROM screens s WHERE s.chain_id = u.chain_id
                    AND s.app_id = u.app_id AND s.page_type = u.page_type) AS registered
FROM u
