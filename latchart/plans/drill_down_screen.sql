-- Every raw row of the home screen of hanbit_mart.
SELECT * FROM page_loads
WHERE chain_id = 'hanbit_mart' AND app_id = 'HOM00001' AND page_name = '메인 홈'
  AND page_type = 'main'
