WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT id, latitude, longitude, room_type,
       CASE room_type WHEN 'Entire home/apt' THEN 'green' WHEN 'Private room' THEN 'red' WHEN 'Shared room' THEN 'blue' END AS colour
FROM cur
