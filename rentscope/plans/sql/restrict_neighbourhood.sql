WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT id, scrape_id, host_id, property_type, review_scores_rating
FROM cur
WHERE neighbourhood_cleansed = 'Las Glicinas' AND review_scores_rating IS NOT NULL
