-- Registered screens shown in the complete log rows under another page_name.
WITH reg AS (SELECT DISTINCT chain_id, app_id, page_type, page_name AS registry_name FROM screens),
lg AS (
    SELECT chain_id, app_id, page_type, page_name AS log_name, count(*) AS log_rows
    FROM page_loads WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time) GROUP BY ALL
)
SELECT chain_id, app_id, page_type, registry_name, log_name, log_rows
FROM reg JOIN lg USING (chain_id, app_id, page_type)
WHERE registry_name IS DISTINCT FROM log_name
