-- Measurement times as fixed-layout text.
SELECT reading_id, strftime(taken_at, '%Y-%m-%d %H:%M:%S') AS taken_text FROM gauge_readings
