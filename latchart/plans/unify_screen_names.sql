-- One name for every spelling of a screen name: Unicode form C, no outer white space, single inner spaces.
WITH spelt AS (
    SELECT chain_id, app_id, page_name, page_type, count(*) AS rows,
           trim(regexp_replace(nfc_normalize(page_name),
                '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
                ' ', 'g')) AS std_name
    FROM page_loads
    WHERE chain_id IS NOT NULL AND app_id IS NOT NULL AND page_name IS NOT NULL AND page_type IS NOT NULL
    GROUP BY chain_id, app_id, page_name, page_type
)
SELECT chain_id, app_id, page_name, page_type, std_name, rows,
       count(*) OVER same AS spellings, CAST(sum(rows) OVER same AS BIGINT) AS std_rows
FROM spelt
WINDOW same AS (PARTITION BY chain_id, app_id, page_type, std_name)
