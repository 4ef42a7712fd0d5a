-- (chain_id, app_id) groups of the registry with several name/type pairs or repeated rows.
WITH g AS (
    SELECT chain_id, app_id, count(*) AS registry_rows,
           count(DISTINCT (page_name, page_type)) AS variants,
           count(DISTINCT (chain_id, app_id, page_name, page_type, access_time)) AS d
    FROM screens GROUP BY ALL
)
SELECT chain_id, app_id, registry_rows, variants, registry_rows - d AS repeated
FROM g WHERE variants > 1 OR registry_rows - d > 0
