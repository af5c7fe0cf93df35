WITH t AS (
  SELECT * REPLACE (
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN isnan(review_scores_rating) THEN NULL ELSE review_scores_rating END AS review_scores_rating,
    CASE WHEN isnan(review_scores_accuracy) THEN NULL ELSE review_scores_accuracy END AS review_scores_accuracy,
    CASE WHEN isnan(review_scores_cleanliness) THEN NULL ELSE review_scores_cleanliness END AS review_scores_cleanliness,
    CASE WHEN isnan(review_scores_checkin) THEN NULL ELSE review_scores_checkin END AS review_scores_checkin,
    CASE WHEN isnan(review_scores_communication) THEN NULL ELSE review_scores_communication END AS review_scores_communication,
    CASE WHEN isnan(review_scores_location) THEN NULL ELSE review_scores_location END AS review_scores_location,
    CASE WHEN isnan(review_scores_value) THEN NULL ELSE review_scores_value END AS review_scores_value,
    CASE WHEN isnan(reviews_per_month) THEN NULL ELSE reviews_per_month END AS reviews_per_month)
  FROM listings
), long AS (
  FROM (SELECT COLUMNS(lambda c: c IN ('host_total_listings_count', 'latitude', 'longitude', 'accommodates', 'bedrooms', 'beds', 'minimum_nights', 'maximum_minimum_nights', 'availability_30', 'availability_60', 'availability_90', 'availability_365', 'number_of_reviews', 'review_scores_rating', 'review_scores_accuracy', 'review_scores_cleanliness', 'review_scores_checkin', 'review_scores_communication', 'review_scores_location', 'review_scores_value', 'calculated_host_listings_count', 'calculated_host_listings_count_entire_homes', 'calculated_host_listings_count_private_rooms', 'reviews_per_month'))::DOUBLE FROM t) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))
), q AS (
  SELECT col, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3, count_if(v IS NULL) AS gaps
  FROM long GROUP BY col
)
SELECT l.col AS "column",
       count_if(l.v < q.q1 - 1.5 * (q.q3 - q.q1) OR l.v > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM long l JOIN q ON q.col = l.col
WHERE q.gaps > 0
GROUP BY l.col
