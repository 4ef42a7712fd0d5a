-- The three monthly batches stacked: every log row as often as it occurs.
SELECT * FROM page_loads
