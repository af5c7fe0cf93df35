WITH cur AS (
  SELECT * REPLACE (TRY_CAST(regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE) AS price)
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), a AS (
  SELECT id, md5('699:' || id::VARCHAR) AS h FROM cur WHERE neighbourhood_cleansed = 'Las Glicinas'
)
SELECT id,
       CASE WHEN row_number() OVER (ORDER BY h, id) <= (SELECT count(*) FROM a) * 6 // 10 THEN 'train' ELSE 'valid' END AS split
FROM a
