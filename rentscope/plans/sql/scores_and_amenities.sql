WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT property_type,
       min(review_scores_rating) AS min_review_score,
       max(review_scores_rating) AS max_review_score,
       CASE WHEN count(amenities) = count(*)
            THEN round_even(avg(length(amenities) - length(replace(amenities, ',', '')) + 1), 0) END::BIGINT AS avg_amenities
FROM cur
GROUP BY property_type
