-- Distinct screens of the complete log rows whose chain, app and type the registry lacks.
SELECT DISTINCT chain_id, app_id, page_name, page_type FROM page_loads p
WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)
  AND NOT EXISTS (SELECT 1 FROM screens s WHERE s.chain_id = p.chain_id
                  AND s.app_id = p.app_id AND s.page_type = p.page_type)
