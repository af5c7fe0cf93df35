WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), q AS (
  SELECT room_type, quantile_cont(number_of_reviews, 0.25) AS q1, quantile_cont(number_of_reviews, 0.5) AS median,
         quantile_cont(number_of_reviews, 0.75) AS q3
  FROM cur WHERE number_of_reviews IS NOT NULL GROUP BY room_type
)
SELECT q.room_type, q.q1, q.median, q.q3,
       min(c.number_of_reviews) FILTER (WHERE c.number_of_reviews >= q.q1 - 1.5 * (q.q3 - q.q1))::DOUBLE AS lower_whisker,
       max(c.number_of_reviews) FILTER (WHERE c.number_of_reviews <= q.q3 + 1.5 * (q.q3 - q.q1))::DOUBLE AS upper_whisker,
       count_if(c.number_of_reviews < q.q1 - 1.5 * (q.q3 - q.q1) OR c.number_of_reviews > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM cur c JOIN q ON q.room_type IS NOT DISTINCT FROM c.room_type
WHERE c.number_of_reviews IS NOT NULL
GROUP BY q.room_type, q.q1, q.median, q.q3
