SELECT DISTINCT id, scrape_id, last_scraped, host_id, neighbourhood_cleansed, property_type, room_type,
       accommodates, bedrooms, beds,
       TRY_CAST(regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE) AS price,
       minimum_nights, number_of_reviews,
       CASE WHEN isnan(review_scores_rating) THEN NULL ELSE review_scores_rating END AS review_scores_rating,
       CASE WHEN isnan(reviews_per_month) THEN NULL ELSE reviews_per_month END AS reviews_per_month,
       CASE WHEN host_is_superhost = 't' THEN true WHEN host_is_superhost = 'f' THEN false END AS host_is_superhost,
       CASE WHEN instant_bookable = 't' THEN true WHEN instant_bookable = 'f' THEN false END AS instant_bookable
FROM listings
