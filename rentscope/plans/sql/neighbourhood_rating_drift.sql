WITH s AS (SELECT DISTINCT id, scrape_id, neighbourhood_cleansed, review_scores_rating FROM listings),
per AS (
  SELECT neighbourhood_cleansed, scrape_id, count(*) AS listings,
         count(review_scores_rating) AS rated, avg(review_scores_rating) AS mean_rating
  FROM s
  GROUP BY neighbourhood_cleansed, scrape_id
)
SELECT neighbourhood_cleansed, scrape_id, listings, rated, mean_rating,
       mean_rating - lag(mean_rating) OVER (PARTITION BY neighbourhood_cleansed ORDER BY scrape_id) AS change
FROM per
