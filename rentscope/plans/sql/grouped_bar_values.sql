WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT bedrooms, room_type, count(*)::BIGINT AS listings, sum(number_of_reviews)::BIGINT AS total_reviews,
       max(number_of_reviews)::INTEGER AS max_reviews
FROM cur GROUP BY bedrooms, room_type
