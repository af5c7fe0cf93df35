WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), per_type AS (
  SELECT property_type, count(*) AS rows_,
         CASE WHEN count(minimum_nights) = count(*) THEN round_even(avg(minimum_nights), 0) END AS m
  FROM cur GROUP BY property_type
)
SELECT property_type, m::BIGINT AS avg_min_nights
FROM per_type
WHERE (SELECT count(*) FROM per_type p WHERE p.rows_ > per_type.rows_) < 10
ORDER BY avg_min_nights DESC NULLS LAST, property_type
