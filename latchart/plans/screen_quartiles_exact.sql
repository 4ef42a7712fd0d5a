-- Exact loading-time quartiles per screen key, NULL key parts grouped as values.
SELECT chain_id, app_id, page_name, page_type, count(*) AS cnt,
       quantile_disc(loading_time, 0.25) AS q1_v, quantile_disc(loading_time, 0.5) AS medi_v,
       quantile_disc(loading_time, 0.75) AS q3_v
FROM page_loads WHERE loading_time IS NOT NULL AND NOT isnan(loading_time)
GROUP BY chain_id, app_id, page_name, page_type
