-- Registry rows flagged when page_name contains the lookup word.
SELECT chain_id, app_id, page_name, contains(page_name, '조회') AS has_text FROM screens
