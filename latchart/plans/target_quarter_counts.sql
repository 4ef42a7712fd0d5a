-- Standards and distinct screens by calendar quarter of set_on.
SELECT CAST(year(set_on) AS INTEGER) AS year, CAST(quarter(set_on) AS INTEGER) AS quarter,
       count(*) AS targets, count(DISTINCT (chain_id, app_id, page_type)) AS screens
FROM screen_targets GROUP BY 1, 2
