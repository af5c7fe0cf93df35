WITH cur AS (
  SELECT id, room_type, accommodates, amenities, try_cast(regexp_replace(trim(price), '[$,]', '', 'g') AS DOUBLE) AS price
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), used AS (
  SELECT id, room_type, accommodates, ln(price) AS y, list_distinct(from_json(amenities, '["VARCHAR"]')) AS items
  FROM cur WHERE price > 0 AND isfinite(price) AND amenities IS NOT NULL
), offered AS (
  SELECT id, room_type, accommodates, y, unnest(items) AS amenity FROM used
), totals AS (
  SELECT room_type, accommodates, count(*) AS n, sum(y) AS s FROM used GROUP BY ALL
), groups AS (
  SELECT o.amenity, o.room_type, o.accommodates, count(*) AS k, sum(y) AS sk, any_value(n) AS n, any_value(s) AS s
  FROM offered o JOIN totals t ON o.room_type IS NOT DISTINCT FROM t.room_type AND o.accommodates IS NOT DISTINCT FROM t.accommodates
  GROUP BY ALL
)
SELECT amenity, sum(k)::BIGINT AS listings, coalesce(sum(k) FILTER (WHERE n > k), 0)::BIGINT AS compared,
       exp(sum(sk - k * (s - sk) / (n - k)) FILTER (WHERE n > k) / sum(k) FILTER (WHERE n > k)) AS price_ratio
FROM groups GROUP BY amenity
