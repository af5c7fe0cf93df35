WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT id,
       regexp_matches(amenities, 'wifi|internet|broadband', 'i') AS internet,
       coalesce(contains(amenities, 'TV') OR contains(amenities, 'Wifi'), false) AS tv_or_wifi,
       contains(amenities, 'Pets allowed') AS pets,
       (length(amenities) - length(replace(amenities, ',', '')) + 1)::INTEGER AS items
FROM cur
