WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), levels AS (
  SELECT unnest(range(min(accommodates), max(accommodates) + 1)) AS accommodates FROM cur
)
SELECT l.accommodates::INTEGER AS accommodates,
       (SELECT count(*) FROM cur c WHERE c.accommodates = l.accommodates)::BIGINT AS listings
FROM levels l
