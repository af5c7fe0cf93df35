WITH cur AS (
  SELECT * REPLACE (TRY_CAST(regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE) AS price)
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT id, price, property_type, neighbourhood_cleansed,
       row_number() OVER (ORDER BY price DESC, id)::INTEGER AS rank
FROM cur
WHERE price IS NOT NULL
ORDER BY price DESC, id
LIMIT 20
