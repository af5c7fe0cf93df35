WITH cur AS (
  SELECT * REPLACE (TRY_CAST(regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE) AS price)
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT n.neighbourhood_group AS district, count(*)::BIGINT AS listings, avg(c.price) AS avg_price
FROM cur c LEFT JOIN neighbourhoods n ON n.neighbourhood = c.neighbourhood_cleansed
GROUP BY n.neighbourhood_group
