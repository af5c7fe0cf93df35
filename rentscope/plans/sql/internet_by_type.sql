WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT property_type,
       count_if(regexp_matches(amenities, 'wifi|internet|broadband', 'i'))::BIGINT AS num_listings_with_internet,
       count(DISTINCT host_id)::BIGINT AS num_hosts
FROM cur
GROUP BY property_type
ORDER BY num_listings_with_internet DESC, property_type
