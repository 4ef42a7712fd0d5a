-- The registry reduced to its four screen columns, every row kept.
SELECT chain_id, app_id, page_name, page_type FROM screens
