WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), f AS (
  SELECT room_type, CASE WHEN host_is_superhost = 't' THEN true WHEN host_is_superhost = 'f' THEN false END AS s FROM cur
)
SELECT room_type, s AS host_is_superhost, count(*)::BIGINT AS listings,
       count(*) / sum(count(*)) OVER (PARTITION BY room_type) AS share
FROM f GROUP BY room_type, s
