-- The ten inspections with the smallest ids.
SELECT * FROM lot_inspections ORDER BY inspection_id LIMIT 10
