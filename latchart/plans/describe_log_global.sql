-- One-row summary of the three time measures, NaN and NULL left out per column.
WITH v AS (
    SELECT CASE WHEN isnan(total_time) THEN NULL ELSE total_time END AS t,
           CASE WHEN isnan(loading_time) THEN NULL ELSE loading_time END AS l,
           CASE WHEN isnan(rendering_time) THEN NULL ELSE rendering_time END AS r
    FROM page_loads
)
SELECT count(t) AS cnt_total_time, count(l) AS cnt_loading_time, count(r) AS cnt_rendering_time,
       CAST(round(CAST(avg(t) AS DECIMAL(28,10)), 4) AS DOUBLE) AS mean_total_time,
       CAST(round(CAST(avg(l) AS DECIMAL(28,10)), 4) AS DOUBLE) AS mean_loading_time,
       CAST(round(CAST(avg(r) AS DECIMAL(28,10)), 4) AS DOUBLE) AS mean_rendering_time,
       max(t) AS max_total_time, max(l) AS max_loading_time, max(r) AS max_rendering_time,
       min(t) AS min_total_time, min(l) AS min_loading_time, min(r) AS min_rendering_time,
       CAST(round(CAST(stddev_samp(t) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sd_total_time,
       CAST(round(CAST(stddev_samp(l) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sd_loading_time,
       CAST(round(CAST(stddev_samp(r) AS DECIMAL(28,10)), 4) AS DOUBLE) AS sd_rendering_time,
       CAST(round(CAST(var_samp(t) AS DECIMAL(28,10)), 4) AS DOUBLE) AS var_total_time,
       CAST(round(CAST(var_samp(l) AS DECIMAL(28,10)), 4) AS DOUBLE) AS var_loading_time,
       CAST(round(CAST(var_samp(r) AS DECIMAL(28,10)), 4) AS DOUBLE) AS var_rendering_time,
       quantile_disc(t, 0.25) AS q1_total_time, quantile_disc(l, 0.25) AS q1_loading_time,
       quantile_disc(r, 0.25) AS q1_rendering_time,
       quantile_disc(t, 0.5) AS q2_total_time, quantile_disc(l, 0.5) AS q2_loading_time,
       quantile_disc(r, 0.5) AS q2_rendering_time,
       quantile_disc(t, 0.75) AS q3_total_time, quantile_disc(l, 0.75) AS q3_loading_time,
       quantile_disc(r, 0.75) AS q3_rendering_time
FROM v
