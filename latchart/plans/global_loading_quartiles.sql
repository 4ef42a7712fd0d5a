-- Exact quartiles of every non-NULL, non-NaN loading time.
SELECT count(*) AS n, quantile_disc(loading_time, 0.25) AS q1,
       quantile_disc(loading_time, 0.5) AS q2, quantile_disc(loading_time, 0.75) AS q3
FROM page_loads WHERE loading_time IS NOT NULL AND NOT isnan(loading_time)
