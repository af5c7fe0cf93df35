WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), f AS (
  SELECT room_type, CASE WHEN host_is_superhost = 't' THEN true WHEN host_is_superhost = 'f' THEN false END AS s FROM cur
), c AS (
  SELECT room_type, s, count(*) AS listings, CASE WHEN s = false THEN 0 WHEN s = true THEN 1 ELSE 2 END AS o
  FROM f GROUP BY room_type, s
)
SELECT room_type, s AS host_is_superhost, listings::BIGINT AS listings,
       coalesce(sum(listings) OVER (PARTITION BY room_type ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS y_low,
       (coalesce(sum(listings) OVER (PARTITION BY room_type ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + listings)::BIGINT AS y_high
FROM c
