-- Registry first-access text read as yyyyMMddHHmm; anything else NULL.
SELECT chain_id, app_id, page_type, access_time,
       CASE WHEN regexp_full_match(access_time, '[0-9]{12}')
            THEN try_strptime(access_time, '%Y%m%d%H%M') END AS first_access
FROM screens
