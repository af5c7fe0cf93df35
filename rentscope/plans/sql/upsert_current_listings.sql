WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT id, scrape_id, host_id, neighbourhood_cleansed, room_type,
       TRY_CAST(regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE) AS price,
       number_of_reviews, availability_365
FROM cur
