WITH d AS (
  SELECT DISTINCT id, scrape_id, neighbourhood_cleansed AS place, availability_30 AS a, availability_60 AS b, availability_90 AS c,
         availability_365 AS d, first_review, last_review, last_scraped, number_of_reviews AS n,
         CASE WHEN NOT isnan(review_scores_rating) THEN review_scores_rating END AS rating,
         TRY_CAST(regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE) AS price
  FROM listings
), r AS (
  SELECT *, lag(n) OVER (PARTITION BY id ORDER BY scrape_id) AS before FROM d
), f AS (
  SELECT scrape_id, unnest([
    {'rule': 'price', 'broken': price IS NULL OR NOT isfinite(price) OR price <= 0},
    {'rule': 'neighbourhood', 'broken': place IS NULL OR place NOT IN (SELECT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL)},
    {'rule': 'availability', 'broken': a > b OR b > c OR c > d},
    {'rule': 'review_order', 'broken': first_review > last_review},
    {'rule': 'review_date', 'broken': first_review > last_scraped OR last_review > last_scraped},
    {'rule': 'no_reviews', 'broken': n = 0 AND (first_review IS NOT NULL OR last_review IS NOT NULL OR rating IS NOT NULL)},
    {'rule': 'rating', 'broken': rating < 0 OR rating > 5},
    {'rule': 'review_count', 'broken': n < before}
  ]) AS x
  FROM r
)
SELECT scrape_id, x.rule AS rule, count(*)::BIGINT AS rows, count(*) FILTER (WHERE x.broken)::BIGINT AS failed
FROM f GROUP BY scrape_id, x.rule
