WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), levels AS (
  SELECT property_type, row_number() OVER (ORDER BY property_type COLLATE "C")::INTEGER AS level
  FROM (SELECT DISTINCT property_type FROM cur WHERE property_type IS NOT NULL)
)
SELECT w.scenario_id, w.property_type, l.level
FROM what_if w LEFT JOIN levels l ON l.property_type = w.property_type
