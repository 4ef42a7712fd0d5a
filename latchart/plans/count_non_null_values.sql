-- Row count and non-NULL values of each log column.
SELECT count(*) AS rows, count(access_time) AS n_access_time, count(chain_id) AS n_chain_id,
       count(app_id) AS n_app_id, count(page_name) AS n_page_name, count(page_type) AS n_page_type,
       count(total_time) AS n_total_time, count(loading_time) AS n_loading_time,
       count(rendering_time) AS n_rendering_time, count(user_id) AS n_user_id,
       count(user_ip) AS n_user_ip, count(browser_type) AS n_browser_type,
       count(received_at) AS n_received_at
FROM page_loads
