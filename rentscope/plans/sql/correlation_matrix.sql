WITH cur AS (
  SELECT * REPLACE (TRY_CAST(regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE) AS price)
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), p AS (
  SELECT 'accommodates' AS col_a, 'accommodates' AS col_b, CASE WHEN count(accommodates) = count(*) AND count(accommodates) = count(*) AND stddev_samp(accommodates) > 0 AND stddev_samp(accommodates) > 0 THEN covar_samp(accommodates, accommodates) / (stddev_samp(accommodates) * stddev_samp(accommodates)) END AS r FROM cur
  UNION ALL
  SELECT 'accommodates' AS col_a, 'bedrooms' AS col_b, CASE WHEN count(accommodates) = count(*) AND count(bedrooms) = count(*) AND stddev_samp(accommodates) > 0 AND stddev_samp(bedrooms) > 0 THEN covar_samp(accommodates, bedrooms) / (stddev_samp(accommodates) * stddev_samp(bedrooms)) END AS r FROM cur
  UNION ALL
  SELECT 'accommodates' AS col_a, 'beds' AS col_b, CASE WHEN count(accommodates) = count(*) AND count(beds) = count(*) AND stddev_samp(accommodates) > 0 AND stddev_samp(beds) > 0 THEN covar_samp(accommodates, beds) / (stddev_samp(accommodates) * stddev_samp(beds)) END AS r FROM cur
  UNION ALL
  SELECT 'accommodates' AS col_a, 'minimum_nights' AS col_b, CASE WHEN count(accommodates) = count(*) AND count(minimum_nights) = count(*) AND stddev_samp(accommodates) > 0 AND stddev_samp(minimum_nights) > 0 THEN covar_samp(accommodates, minimum_nights) / (stddev_samp(accommodates) * stddev_samp(minimum_nights)) END AS r FROM cur
  UNION ALL
  SELECT 'accommodates' AS col_a, 'availability_30' AS col_b, CASE WHEN count(accommodates) = count(*) AND count(availability_30) = count(*) AND stddev_samp(accommodates) > 0 AND stddev_samp(availability_30) > 0 THEN covar_samp(accommodates, availability_30) / (stddev_samp(accommodates) * stddev_samp(availability_30)) END AS r FROM cur
  UNION ALL
  SELECT 'accommodates' AS col_a, 'availability_90' AS col_b, CASE WHEN count(accommodates) = count(*) AND count(availability_90) = count(*) AND stddev_samp(accommodates) > 0 AND stddev_samp(availability_90) > 0 THEN covar_samp(accommodates, availability_90) / (stddev_samp(accommodates) * stddev_samp(availability_90)) END AS r FROM cur
  UNION ALL
  SELECT 'accommodates' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN count(accommodates) = count(*) AND count(number_of_reviews) = count(*) AND stddev_samp(accommodates) > 0 AND stddev_samp(number_of_reviews) > 0 THEN covar_samp(accommodates, number_of_reviews) / (stddev_samp(accommodates) * stddev_samp(number_of_reviews)) END AS r FROM cur
  UNION ALL
  SELECT 'accommodates' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN count(accommodates) = count(*) AND count(review_scores_rating) = count(*) AND stddev_samp(accommodates) > 0 AND stddev_samp(review_scores_rating) > 0 THEN covar_samp(accommodates, review_scores_rating) / (stddev_samp(accommodates) * stddev_samp(review_scores_rating)) END AS r FROM cur
  UNION ALL
  SELECT 'bedrooms' AS col_a, 'accommodates' AS col_b, CASE WHEN count(bedrooms) = count(*) AND count(accommodates) = count(*) AND stddev_samp(bedrooms) > 0 AND stddev_samp(accommodates) > 0 THEN covar_samp(bedrooms, accommodates) / (stddev_samp(bedrooms) * stddev_samp(accommodates)) END AS r FROM cur
  UNION ALL
  SELECT 'bedrooms' AS col_a, 'bedrooms' AS col_b, CASE WHEN count(bedrooms) = count(*) AND count(bedrooms) = count(*) AND stddev_samp(bedrooms) > 0 AND stddev_samp(bedrooms) > 0 THEN covar_samp(bedrooms, bedrooms) / (stddev_samp(bedrooms) * stddev_samp(bedrooms)) END AS r FROM cur
  UNION ALL
  SELECT 'bedrooms' AS col_a, 'beds' AS col_b, CASE WHEN count(bedrooms) = count(*) AND count(beds) = count(*) AND stddev_samp(bedrooms) > 0 AND stddev_samp(beds) > 0 THEN covar_samp(bedrooms, beds) / (stddev_samp(bedrooms) * stddev_samp(beds)) END AS r FROM cur
  UNION ALL
  SELECT 'bedrooms' AS col_a, 'minimum_nights' AS col_b, CASE WHEN count(bedrooms) = count(*) AND count(minimum_nights) = count(*) AND stddev_samp(bedrooms) > 0 AND stddev_samp(minimum_nights) > 0 THEN covar_samp(bedrooms, minimum_nights) / (stddev_samp(bedrooms) * stddev_samp(minimum_nights)) END AS r FROM cur
  UNION ALL
  SELECT 'bedrooms' AS col_a, 'availability_30' AS col_b, CASE WHEN count(bedrooms) = count(*) AND count(availability_30) = count(*) AND stddev_samp(bedrooms) > 0 AND stddev_samp(availability_30) > 0 THEN covar_samp(bedrooms, availability_30) / (stddev_samp(bedrooms) * stddev_samp(availability_30)) END AS r FROM cur
  UNION ALL
  SELECT 'bedrooms' AS col_a, 'availability_90' AS col_b, CASE WHEN count(bedrooms) = count(*) AND count(availability_90) = count(*) AND stddev_samp(bedrooms) > 0 AND stddev_samp(availability_90) > 0 THEN covar_samp(bedrooms, availability_90) / (stddev_samp(bedrooms) * stddev_samp(availability_90)) END AS r FROM cur
  UNION ALL
  SELECT 'bedrooms' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN count(bedrooms) = count(*) AND count(number_of_reviews) = count(*) AND stddev_samp(bedrooms) > 0 AND stddev_samp(number_of_reviews) > 0 THEN covar_samp(bedrooms, number_of_reviews) / (stddev_samp(bedrooms) * stddev_samp(number_of_reviews)) END AS r FROM cur
  UNION ALL
  SELECT 'bedrooms' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN count(bedrooms) = count(*) AND count(review_scores_rating) = count(*) AND stddev_samp(bedrooms) > 0 AND stddev_samp(review_scores_rating) > 0 THEN covar_samp(bedrooms, review_scores_rating) / (stddev_samp(bedrooms) * stddev_samp(review_scores_rating)) END AS r FROM cur
  UNION ALL
  SELECT 'beds' AS col_a, 'accommodates' AS col_b, CASE WHEN count(beds) = count(*) AND count(accommodates) = count(*) AND stddev_samp(beds) > 0 AND stddev_samp(accommodates) > 0 THEN covar_samp(beds, accommodates) / (stddev_samp(beds) * stddev_samp(accommodates)) END AS r FROM cur
  UNION ALL
  SELECT 'beds' AS col_a, 'bedrooms' AS col_b, CASE WHEN count(beds) = count(*) AND count(bedrooms) = count(*) AND stddev_samp(beds) > 0 AND stddev_samp(bedrooms) > 0 THEN covar_samp(beds, bedrooms) / (stddev_samp(beds) * stddev_samp(bedrooms)) END AS r FROM cur
  UNION ALL
  SELECT 'beds' AS col_a, 'beds' AS col_b, CASE WHEN count(beds) = count(*) AND count(beds) = count(*) AND stddev_samp(beds) > 0 AND stddev_samp(beds) > 0 THEN covar_samp(beds, beds) / (stddev_samp(beds) * stddev_samp(beds)) END AS r FROM cur
  UNION ALL
  SELECT 'beds' AS col_a, 'minimum_nights' AS col_b, CASE WHEN count(beds) = count(*) AND count(minimum_nights) = count(*) AND stddev_samp(beds) > 0 AND stddev_samp(minimum_nights) > 0 THEN covar_samp(beds, minimum_nights) / (stddev_samp(beds) * stddev_samp(minimum_nights)) END AS r FROM cur
  UNION ALL
  SELECT 'beds' AS col_a, 'availability_30' AS col_b, CASE WHEN count(beds) = count(*) AND count(availability_30) = count(*) AND stddev_samp(beds) > 0 AND stddev_samp(availability_30) > 0 THEN covar_samp(beds, availability_30) / (stddev_samp(beds) * stddev_samp(availability_30)) END AS r FROM cur
  UNION ALL
  SELECT 'beds' AS col_a, 'availability_90' AS col_b, CASE WHEN count(beds) = count(*) AND count(availability_90) = count(*) AND stddev_samp(beds) > 0 AND stddev_samp(availability_90) > 0 THEN covar_samp(beds, availability_90) / (stddev_samp(beds) * stddev_samp(availability_90)) END AS r FROM cur
  UNION ALL
  SELECT 'beds' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN count(beds) = count(*) AND count(number_of_reviews) = count(*) AND stddev_samp(beds) > 0 AND stddev_samp(number_of_reviews) > 0 THEN covar_samp(beds, number_of_reviews) / (stddev_samp(beds) * stddev_samp(number_of_reviews)) END AS r FROM cur
  UNION ALL
  SELECT 'beds' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN count(beds) = count(*) AND count(review_scores_rating) = count(*) AND stddev_samp(beds) > 0 AND stddev_samp(review_scores_rating) > 0 THEN covar_samp(beds, review_scores_rating) / (stddev_samp(beds) * stddev_samp(review_scores_rating)) END AS r FROM cur
  UNION ALL
  SELECT 'minimum_nights' AS col_a, 'accommodates' AS col_b, CASE WHEN count(minimum_nights) = count(*) AND count(accommodates) = count(*) AND stddev_samp(minimum_nights) > 0 AND stddev_samp(accommodates) > 0 THEN covar_samp(minimum_nights, accommodates) / (stddev_samp(minimum_nights) * stddev_samp(accommodates)) END AS r FROM cur
  UNION ALL
  SELECT 'minimum_nights' AS col_a, 'bedrooms' AS col_b, CASE WHEN count(minimum_nights) = count(*) AND count(bedrooms) = count(*) AND stddev_samp(minimum_nights) > 0 AND stddev_samp(bedrooms) > 0 THEN covar_samp(minimum_nights, bedrooms) / (stddev_samp(minimum_nights) * stddev_samp(bedrooms)) END AS r FROM cur
  UNION ALL
  SELECT 'minimum_nights' AS col_a, 'beds' AS col_b, CASE WHEN count(minimum_nights) = count(*) AND count(beds) = count(*) AND stddev_samp(minimum_nights) > 0 AND stddev_samp(beds) > 0 THEN covar_samp(minimum_nights, beds) / (stddev_samp(minimum_nights) * stddev_samp(beds)) END AS r FROM cur
  UNION ALL
  SELECT 'minimum_nights' AS col_a, 'minimum_nights' AS col_b, CASE WHEN count(minimum_nights) = count(*) AND count(minimum_nights) = count(*) AND stddev_samp(minimum_nights) > 0 AND stddev_samp(minimum_nights) > 0 THEN covar_samp(minimum_nights, minimum_nights) / (stddev_samp(minimum_nights) * stddev_samp(minimum_nights)) END AS r FROM cur
  UNION ALL
  SELECT 'minimum_nights' AS col_a, 'availability_30' AS col_b, CASE WHEN count(minimum_nights) = count(*) AND count(availability_30) = count(*) AND stddev_samp(minimum_nights) > 0 AND stddev_samp(availability_30) > 0 THEN covar_samp(minimum_nights, availability_30) / (stddev_samp(minimum_nights) * stddev_samp(availability_30)) END AS r FROM cur
  UNION ALL
  SELECT 'minimum_nights' AS col_a, 'availability_90' AS col_b, CASE WHEN count(minimum_nights) = count(*) AND count(availability_90) = count(*) AND stddev_samp(minimum_nights) > 0 AND stddev_samp(availability_90) > 0 THEN covar_samp(minimum_nights, availability_90) / (stddev_samp(minimum_nights) * stddev_samp(availability_90)) END AS r FROM cur
  UNION ALL
  SELECT 'minimum_nights' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN count(minimum_nights) = count(*) AND count(number_of_reviews) = count(*) AND stddev_samp(minimum_nights) > 0 AND stddev_samp(number_of_reviews) > 0 THEN covar_samp(minimum_nights, number_of_reviews) / (stddev_samp(minimum_nights) * stddev_samp(number_of_reviews)) END AS r FROM cur
  UNION ALL
  SELECT 'minimum_nights' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN count(minimum_nights) = count(*) AND count(review_scores_rating) = count(*) AND stddev_samp(minimum_nights) > 0 AND stddev_samp(review_scores_rating) > 0 THEN covar_samp(minimum_nights, review_scores_rating) / (stddev_samp(minimum_nights) * stddev_samp(review_scores_rating)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_30' AS col_a, 'accommodates' AS col_b, CASE WHEN count(availability_30) = count(*) AND count(accommodates) = count(*) AND stddev_samp(availability_30) > 0 AND stddev_samp(accommodates) > 0 THEN covar_samp(availability_30, accommodates) / (stddev_samp(availability_30) * stddev_samp(accommodates)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_30' AS col_a, 'bedrooms' AS col_b, CASE WHEN count(availability_30) = count(*) AND count(bedrooms) = count(*) AND stddev_samp(availability_30) > 0 AND stddev_samp(bedrooms) > 0 THEN covar_samp(availability_30, bedrooms) / (stddev_samp(availability_30) * stddev_samp(bedrooms)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_30' AS col_a, 'beds' AS col_b, CASE WHEN count(availability_30) = count(*) AND count(beds) = count(*) AND stddev_samp(availability_30) > 0 AND stddev_samp(beds) > 0 THEN covar_samp(availability_30, beds) / (stddev_samp(availability_30) * stddev_samp(beds)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_30' AS col_a, 'minimum_nights' AS col_b, CASE WHEN count(availability_30) = count(*) AND count(minimum_nights) = count(*) AND stddev_samp(availability_30) > 0 AND stddev_samp(minimum_nights) > 0 THEN covar_samp(availability_30, minimum_nights) / (stddev_samp(availability_30) * stddev_samp(minimum_nights)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_30' AS col_a, 'availability_30' AS col_b, CASE WHEN count(availability_30) = count(*) AND count(availability_30) = count(*) AND stddev_samp(availability_30) > 0 AND stddev_samp(availability_30) > 0 THEN covar_samp(availability_30, availability_30) / (stddev_samp(availability_30) * stddev_samp(availability_30)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_30' AS col_a, 'availability_90' AS col_b, CASE WHEN count(availability_30) = count(*) AND count(availability_90) = count(*) AND stddev_samp(availability_30) > 0 AND stddev_samp(availability_90) > 0 THEN covar_samp(availability_30, availability_90) / (stddev_samp(availability_30) * stddev_samp(availability_90)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_30' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN count(availability_30) = count(*) AND count(number_of_reviews) = count(*) AND stddev_samp(availability_30) > 0 AND stddev_samp(number_of_reviews) > 0 THEN covar_samp(availability_30, number_of_reviews) / (stddev_samp(availability_30) * stddev_samp(number_of_reviews)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_30' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN count(availability_30) = count(*) AND count(review_scores_rating) = count(*) AND stddev_samp(availability_30) > 0 AND stddev_samp(review_scores_rating) > 0 THEN covar_samp(availability_30, review_scores_rating) / (stddev_samp(availability_30) * stddev_samp(review_scores_rating)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_90' AS col_a, 'accommodates' AS col_b, CASE WHEN count(availability_90) = count(*) AND count(accommodates) = count(*) AND stddev_samp(availability_90) > 0 AND stddev_samp(accommodates) > 0 THEN covar_samp(availability_90, accommodates) / (stddev_samp(availability_90) * stddev_samp(accommodates)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_90' AS col_a, 'bedrooms' AS col_b, CASE WHEN count(availability_90) = count(*) AND count(bedrooms) = count(*) AND stddev_samp(availability_90) > 0 AND stddev_samp(bedrooms) > 0 THEN covar_samp(availability_90, bedrooms) / (stddev_samp(availability_90) * stddev_samp(bedrooms)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_90' AS col_a, 'beds' AS col_b, CASE WHEN count(availability_90) = count(*) AND count(beds) = count(*) AND stddev_samp(availability_90) > 0 AND stddev_samp(beds) > 0 THEN covar_samp(availability_90, beds) / (stddev_samp(availability_90) * stddev_samp(beds)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_90' AS col_a, 'minimum_nights' AS col_b, CASE WHEN count(availability_90) = count(*) AND count(minimum_nights) = count(*) AND stddev_samp(availability_90) > 0 AND stddev_samp(minimum_nights) > 0 THEN covar_samp(availability_90, minimum_nights) / (stddev_samp(availability_90) * stddev_samp(minimum_nights)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_90' AS col_a, 'availability_30' AS col_b, CASE WHEN count(availability_90) = count(*) AND count(availability_30) = count(*) AND stddev_samp(availability_90) > 0 AND stddev_samp(availability_30) > 0 THEN covar_samp(availability_90, availability_30) / (stddev_samp(availability_90) * stddev_samp(availability_30)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_90' AS col_a, 'availability_90' AS col_b, CASE WHEN count(availability_90) = count(*) AND count(availability_90) = count(*) AND stddev_samp(availability_90) > 0 AND stddev_samp(availability_90) > 0 THEN covar_samp(availability_90, availability_90) / (stddev_samp(availability_90) * stddev_samp(availability_90)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_90' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN count(availability_90) = count(*) AND count(number_of_reviews) = count(*) AND stddev_samp(availability_90) > 0 AND stddev_samp(number_of_reviews) > 0 THEN covar_samp(availability_90, number_of_reviews) / (stddev_samp(availability_90) * stddev_samp(number_of_reviews)) END AS r FROM cur
  UNION ALL
  SELECT 'availability_90' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN count(availability_90) = count(*) AND count(review_scores_rating) = count(*) AND stddev_samp(availability_90) > 0 AND stddev_samp(review_scores_rating) > 0 THEN covar_samp(availability_90, review_scores_rating) / (stddev_samp(availability_90) * stddev_samp(review_scores_rating)) END AS r FROM cur
  UNION ALL
  SELECT 'number_of_reviews' AS col_a, 'accommodates' AS col_b, CASE WHEN count(number_of_reviews) = count(*) AND count(accommodates) = count(*) AND stddev_samp(number_of_reviews) > 0 AND stddev_samp(accommodates) > 0 THEN covar_samp(number_of_reviews, accommodates) / (stddev_samp(number_of_reviews) * stddev_samp(accommodates)) END AS r FROM cur
  UNION ALL
  SELECT 'number_of_reviews' AS col_a, 'bedrooms' AS col_b, CASE WHEN count(number_of_reviews) = count(*) AND count(bedrooms) = count(*) AND stddev_samp(number_of_reviews) > 0 AND stddev_samp(bedrooms) > 0 THEN covar_samp(number_of_reviews, bedrooms) / (stddev_samp(number_of_reviews) * stddev_samp(bedrooms)) END AS r FROM cur
  UNION ALL
  SELECT 'number_of_reviews' AS col_a, 'beds' AS col_b, CASE WHEN count(number_of_reviews) = count(*) AND count(beds) = count(*) AND stddev_samp(number_of_reviews) > 0 AND stddev_samp(beds) > 0 THEN covar_samp(number_of_reviews, beds) / (stddev_samp(number_of_reviews) * stddev_samp(beds)) END AS r FROM cur
  UNION ALL
  SELECT 'number_of_reviews' AS col_a, 'minimum_nights' AS col_b, CASE WHEN count(number_of_reviews) = count(*) AND count(minimum_nights) = count(*) AND stddev_samp(number_of_reviews) > 0 AND stddev_samp(minimum_nights) > 0 THEN covar_samp(number_of_reviews, minimum_nights) / (stddev_samp(number_of_reviews) * stddev_samp(minimum_nights)) END AS r FROM cur
  UNION ALL
  SELECT 'number_of_reviews' AS col_a, 'availability_30' AS col_b, CASE WHEN count(number_of_reviews) = count(*) AND count(availability_30) = count(*) AND stddev_samp(number_of_reviews) > 0 AND stddev_samp(availability_30) > 0 THEN covar_samp(number_of_reviews, availability_30) / (stddev_samp(number_of_reviews) * stddev_samp(availability_30)) END AS r FROM cur
  UNION ALL
  SELECT 'number_of_reviews' AS col_a, 'availability_90' AS col_b, CASE WHEN count(number_of_reviews) = count(*) AND count(availability_90) = count(*) AND stddev_samp(number_of_reviews) > 0 AND stddev_samp(availability_90) > 0 THEN covar_samp(number_of_reviews, availability_90) / (stddev_samp(number_of_reviews) * stddev_samp(availability_90)) END AS r FROM cur
  UNION ALL
  SELECT 'number_of_reviews' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN count(number_of_reviews) = count(*) AND count(number_of_reviews) = count(*) AND stddev_samp(number_of_reviews) > 0 AND stddev_samp(number_of_reviews) > 0 THEN covar_samp(number_of_reviews, number_of_reviews) / (stddev_samp(number_of_reviews) * stddev_samp(number_of_reviews)) END AS r FROM cur
  UNION ALL
  SELECT 'number_of_reviews' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN count(number_of_reviews) = count(*) AND count(review_scores_rating) = count(*) AND stddev_samp(number_of_reviews) > 0 AND stddev_samp(review_scores_rating) > 0 THEN covar_samp(number_of_reviews, review_scores_rating) / (stddev_samp(number_of_reviews) * stddev_samp(review_scores_rating)) END AS r FROM cur
  UNION ALL
  SELECT 'review_scores_rating' AS col_a, 'accommodates' AS col_b, CASE WHEN count(review_scores_rating) = count(*) AND count(accommodates) = count(*) AND stddev_samp(review_scores_rating) > 0 AND stddev_samp(accommodates) > 0 THEN covar_samp(review_scores_rating, accommodates) / (stddev_samp(review_scores_rating) * stddev_samp(accommodates)) END AS r FROM cur
  UNION ALL
  SELECT 'review_scores_rating' AS col_a, 'bedrooms' AS col_b, CASE WHEN count(review_scores_rating) = count(*) AND count(bedrooms) = count(*) AND stddev_samp(review_scores_rating) > 0 AND stddev_samp(bedrooms) > 0 THEN covar_samp(review_scores_rating, bedrooms) / (stddev_samp(review_scores_rating) * stddev_samp(bedrooms)) END AS r FROM cur
  UNION ALL
  SELECT 'review_scores_rating' AS col_a, 'beds' AS col_b, CASE WHEN count(review_scores_rating) = count(*) AND count(beds) = count(*) AND stddev_samp(review_scores_rating) > 0 AND stddev_samp(beds) > 0 THEN covar_samp(review_scores_rating, beds) / (stddev_samp(review_scores_rating) * stddev_samp(beds)) END AS r FROM cur
  UNION ALL
  SELECT 'review_scores_rating' AS col_a, 'minimum_nights' AS col_b, CASE WHEN count(review_scores_rating) = count(*) AND count(minimum_nights) = count(*) AND stddev_samp(review_scores_rating) > 0 AND stddev_samp(minimum_nights) > 0 THEN covar_samp(review_scores_rating, minimum_nights) / (stddev_samp(review_scores_rating) * stddev_samp(minimum_nights)) END AS r FROM cur
  UNION ALL
  SELECT 'review_scores_rating' AS col_a, 'availability_30' AS col_b, CASE WHEN count(review_scores_rating) = count(*) AND count(availability_30) = count(*) AND stddev_samp(review_scores_rating) > 0 AND stddev_samp(availability_30) > 0 THEN covar_samp(review_scores_rating, availability_30) / (stddev_samp(review_scores_rating) * stddev_samp(availability_30)) END AS r FROM cur
  UNION ALL
  SELECT 'review_scores_rating' AS col_a, 'availability_90' AS col_b, CASE WHEN count(review_scores_rating) = count(*) AND count(availability_90) = count(*) AND stddev_samp(review_scores_rating) > 0 AND stddev_samp(availability_90) > 0 THEN covar_samp(review_scores_rating, availability_90) / (stddev_samp(review_scores_rating) * stddev_samp(availability_90)) END AS r FROM cur
  UNION ALL
  SELECT 'review_scores_rating' AS col_a, 'number_of_reviews' AS col_b, CASE WHEN count(review_scores_rating) = count(*) AND count(number_of_reviews) = count(*) AND stddev_samp(review_scores_rating) > 0 AND stddev_samp(number_of_reviews) > 0 THEN covar_samp(review_scores_rating, number_of_reviews) / (stddev_samp(review_scores_rating) * stddev_samp(number_of_reviews)) END AS r FROM cur
  UNION ALL
  SELECT 'review_scores_rating' AS col_a, 'review_scores_rating' AS col_b, CASE WHEN count(review_scores_rating) = count(*) AND count(review_scores_rating) = count(*) AND stddev_samp(review_scores_rating) > 0 AND stddev_samp(review_scores_rating) > 0 THEN covar_samp(review_scores_rating, review_scores_rating) / (stddev_samp(review_scores_rating) * stddev_samp(review_scores_rating)) END AS r FROM cur
)
SELECT col_a, col_b, r FROM p
