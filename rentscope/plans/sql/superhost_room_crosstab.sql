WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), flagged AS (
  SELECT room_type,
         CASE WHEN host_is_superhost = 't' THEN true WHEN host_is_superhost = 'f' THEN false END AS s
  FROM cur
), grid AS (
  SELECT r.room_type, f.s
  FROM (SELECT DISTINCT room_type FROM cur WHERE room_type IS NOT NULL) r,
       (VALUES (true), (false)) f(s)
)
SELECT g.room_type, g.s AS host_is_superhost,
       (SELECT count(*) FROM flagged x WHERE x.room_type = g.room_type AND x.s = g.s)::BIGINT AS listings
FROM grid g
