WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT property_type,
       count(*)::BIGINT AS n,
       avg(TRY_CAST(regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE)) AS avg_price
FROM cur
GROUP BY property_type
ORDER BY n DESC, property_type
