-- i-th complete access of two screens side by side.
WITH clean AS (SELECT * FROM page_loads WHERE access_time IS NOT NULL AND chain_id IS NOT NULL AND app_id IS NOT NULL
      AND page_name IS NOT NULL AND page_type IS NOT NULL AND total_time IS NOT NULL
      AND loading_time IS NOT NULL AND rendering_time IS NOT NULL AND user_id IS NOT NULL
      AND user_ip IS NOT NULL AND browser_type IS NOT NULL
      AND NOT isnan(total_time) AND NOT isnan(loading_time) AND NOT isnan(rendering_time)),
a AS (SELECT row_number() OVER (ORDER BY access_time, loading_time) AS i, access_time, loading_time
      FROM clean WHERE chain_id = 'hanbit_mart' AND app_id = 'HOM00001'
        AND page_name = '메인 홈' AND page_type = 'main'),
b AS (SELECT row_number() OVER (ORDER BY access_time, loading_time) AS i, access_time, loading_time
      FROM clean WHERE chain_id = 'maru_express' AND app_id = 'INV24470'
        AND page_name = '재고 현황' AND page_type = 'main')
SELECT a.i, a.access_time AS a_access, a.loading_time AS a_loading,
       b.access_time AS b_access, b.loading_time AS b_loading
FROM a JOIN b USING (i)
