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
  FROM (SELECT COLUMNS(*)::VARCHAR FROM t) UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(*)))
)
SELECT col AS "column", (count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values
FROM long GROUP BY col
