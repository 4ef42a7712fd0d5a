-- Arrival delay per access day.
SELECT CAST(access_time AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE received_at > access_time + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (WHERE CAST(received_at AS DATE) > CAST(access_time AS DATE)) AS next_day_rows,
       CAST(floor(max(epoch_us(received_at) - epoch_us(access_time)) / 1000000) AS BIGINT) AS max_delay_s
FROM page_loads GROUP BY 1
