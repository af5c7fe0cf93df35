WITH one AS (
  SELECT DISTINCT id, scrape_id, host_id, room_type, accommodates,
         CASE host_is_superhost WHEN 't' THEN true WHEN 'f' THEN false END AS host_is_superhost,
         CASE instant_bookable WHEN 't' THEN true WHEN 'f' THEN false END AS instant_bookable
  FROM listings
), numbered AS (
  SELECT *, dense_rank() OVER (ORDER BY scrape_id) AS n FROM one
), runs AS (
  -- Within equal values, successive rounds keep their distance to the row number.
  SELECT *, n - row_number() OVER (
    PARTITION BY id, host_id, room_type, accommodates, host_is_superhost, instant_bookable ORDER BY n) AS run
  FROM numbered
)
SELECT id, min(scrape_id) AS from_scrape_id, max(scrape_id) AS to_scrape_id, count(*)::INT AS rounds,
       max(scrape_id) = (SELECT max(scrape_id) FROM listings) AS is_open,
       host_id, room_type, accommodates, host_is_superhost, instant_bookable
FROM runs
GROUP BY id, run, host_id, room_type, accommodates, host_is_superhost, instant_bookable
