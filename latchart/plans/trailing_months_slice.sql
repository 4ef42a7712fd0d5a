-- Raw rows of the 3 months up to the last access day.
WITH params AS (SELECT max(CAST(access_time AS DATE)) AS as_of FROM page_loads)
SELECT p.* FROM page_loads p, params
WHERE CAST(p.access_time AS DATE) > CAST(params.as_of - INTERVAL 3 MONTH AS DATE)
  AND CAST(p.access_time AS DATE) <= params.as_of
