WITH known AS (
  SELECT id, max(scrape_id) AS newest,
         arg_max(neighbourhood_cleansed, scrape_id) FILTER (WHERE neighbourhood_cleansed IS NOT NULL) AS neighbourhood_cleansed,
         max(scrape_id) FILTER (WHERE neighbourhood_cleansed IS NOT NULL) AS at_neighbourhood_cleansed,
         arg_max(bedrooms, scrape_id) FILTER (WHERE bedrooms IS NOT NULL) AS bedrooms,
         max(scrape_id) FILTER (WHERE bedrooms IS NOT NULL) AS at_bedrooms,
         arg_max(beds, scrape_id) FILTER (WHERE beds IS NOT NULL) AS beds,
         max(scrape_id) FILTER (WHERE beds IS NOT NULL) AS at_beds,
         arg_max(first_review, scrape_id) FILTER (WHERE first_review IS NOT NULL) AS first_review,
         max(scrape_id) FILTER (WHERE first_review IS NOT NULL) AS at_first_review,
         arg_max(last_review, scrape_id) FILTER (WHERE last_review IS NOT NULL) AS last_review,
         max(scrape_id) FILTER (WHERE last_review IS NOT NULL) AS at_last_review,
         arg_max(CASE WHEN NOT isnan(review_scores_rating) THEN review_scores_rating END, scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_rating) THEN review_scores_rating END IS NOT NULL) AS review_scores_rating,
         max(scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_rating) THEN review_scores_rating END IS NOT NULL) AS at_review_scores_rating,
         arg_max(CASE WHEN NOT isnan(review_scores_accuracy) THEN review_scores_accuracy END, scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_accuracy) THEN review_scores_accuracy END IS NOT NULL) AS review_scores_accuracy,
         max(scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_accuracy) THEN review_scores_accuracy END IS NOT NULL) AS at_review_scores_accuracy,
         arg_max(CASE WHEN NOT isnan(review_scores_cleanliness) THEN review_scores_cleanliness END, scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_cleanliness) THEN review_scores_cleanliness END IS NOT NULL) AS review_scores_cleanliness,
         max(scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_cleanliness) THEN review_scores_cleanliness END IS NOT NULL) AS at_review_scores_cleanliness,
         arg_max(CASE WHEN NOT isnan(review_scores_checkin) THEN review_scores_checkin END, scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_checkin) THEN review_scores_checkin END IS NOT NULL) AS review_scores_checkin,
         max(scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_checkin) THEN review_scores_checkin END IS NOT NULL) AS at_review_scores_checkin,
         arg_max(CASE WHEN NOT isnan(review_scores_communication) THEN review_scores_communication END, scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_communication) THEN review_scores_communication END IS NOT NULL) AS review_scores_communication,
         max(scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_communication) THEN review_scores_communication END IS NOT NULL) AS at_review_scores_communication,
         arg_max(CASE WHEN NOT isnan(review_scores_location) THEN review_scores_location END, scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_location) THEN review_scores_location END IS NOT NULL) AS review_scores_location,
         max(scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_location) THEN review_scores_location END IS NOT NULL) AS at_review_scores_location,
         arg_max(CASE WHEN NOT isnan(review_scores_value) THEN review_scores_value END, scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_value) THEN review_scores_value END IS NOT NULL) AS review_scores_value,
         max(scrape_id) FILTER (WHERE CASE WHEN NOT isnan(review_scores_value) THEN review_scores_value END IS NOT NULL) AS at_review_scores_value,
         arg_max(CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END, scrape_id) FILTER (WHERE CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END IS NOT NULL) AS reviews_per_month,
         max(scrape_id) FILTER (WHERE CASE WHEN NOT isnan(reviews_per_month) THEN reviews_per_month END IS NOT NULL) AS at_reviews_per_month
  FROM listings GROUP BY id
)
SELECT id, newest AS scrape_id, neighbourhood_cleansed, bedrooms, beds, first_review, last_review, review_scores_rating, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_location, review_scores_value, reviews_per_month,
       (coalesce(at_neighbourhood_cleansed < newest, false)::INT
        + coalesce(at_bedrooms < newest, false)::INT
        + coalesce(at_beds < newest, false)::INT
        + coalesce(at_first_review < newest, false)::INT
        + coalesce(at_last_review < newest, false)::INT
        + coalesce(at_review_scores_rating < newest, false)::INT
        + coalesce(at_review_scores_accuracy < newest, false)::INT
        + coalesce(at_review_scores_cleanliness < newest, false)::INT
        + coalesce(at_review_scores_checkin < newest, false)::INT
        + coalesce(at_review_scores_communication < newest, false)::INT
        + coalesce(at_review_scores_location < newest, false)::INT
        + coalesce(at_review_scores_value < newest, false)::INT
        + coalesce(at_reviews_per_month < newest, false)::INT)::INT AS filled
FROM known
