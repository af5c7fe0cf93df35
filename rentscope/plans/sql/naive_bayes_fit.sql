WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), a AS (
  SELECT id, property_type, room_type, accommodates::VARCHAR AS accommodates, bathrooms_text,
         number_of_reviews::VARCHAR AS number_of_reviews, instant_bookable AS label
  FROM cur WHERE neighbourhood_cleansed = 'Las Glicinas' AND instant_bookable IN ('t', 'f')
), s AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('699:' || id::VARCHAR), id) <= (SELECT count(*) FROM a) * 6 // 10
                 THEN 'train' ELSE 'valid' END AS split
  FROM a
), tr AS (SELECT * FROM s WHERE split = 'train'), long AS (
  SELECT label, 'property_type' AS feature, property_type AS value FROM tr
  UNION ALL SELECT label, 'room_type', room_type FROM tr
  UNION ALL SELECT label, 'accommodates', accommodates FROM tr
  UNION ALL SELECT label, 'bathrooms_text', bathrooms_text FROM tr
  UNION ALL SELECT label, 'number_of_reviews', number_of_reviews FROM tr
), lc AS (SELECT label, count(*) AS n FROM tr GROUP BY label),
vals AS (SELECT DISTINCT feature, value FROM long WHERE value IS NOT NULL),
model AS (
  SELECT v.feature, v.value, l.label,
         (SELECT count(*) FROM long x WHERE x.feature = v.feature AND x.value = v.value AND x.label = l.label) / l.n AS share
  FROM vals v, lc l
  UNION ALL
  SELECT '(prior)', NULL, label, n / (SELECT sum(n) FROM lc) FROM lc
)
SELECT feature, value, label, share FROM model
