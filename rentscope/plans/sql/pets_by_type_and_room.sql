WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT property_type, room_type, count(*)::BIGINT AS num_listings
FROM cur
WHERE contains(amenities, 'Pets allowed')
GROUP BY property_type, room_type
ORDER BY num_listings DESC, property_type, room_type
