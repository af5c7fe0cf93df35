WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT property_type,
       row_number() OVER (ORDER BY property_type COLLATE "C")::INTEGER AS level,
       count(*)::BIGINT AS listings
FROM cur
WHERE property_type IS NOT NULL
GROUP BY property_type
