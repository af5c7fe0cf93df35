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
), tr AS (SELECT * FROM s WHERE split = 'train'), va AS (SELECT * FROM s WHERE split = 'valid'), long AS (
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
), q AS (
  SELECT id, 'property_type' AS feature, property_type AS value FROM va
  UNION ALL SELECT id, 'room_type', room_type FROM va
  UNION ALL SELECT id, 'accommodates', accommodates FROM va
  UNION ALL SELECT id, 'bathrooms_text', bathrooms_text FROM va
  UNION ALL SELECT id, 'number_of_reviews', number_of_reviews FROM va
), prod AS (
  SELECT q.id, m.label, product(CASE WHEN m.share = 0 THEN 0.001 ELSE m.share END) AS p
  FROM q JOIN model m ON m.feature = q.feature AND m.value = q.value
  WHERE q.value IS NOT NULL
  GROUP BY q.id, m.label
), sc AS (
  SELECT v.id,
         max(CASE WHEN pr.label = 't' THEN pr.share * coalesce(p.p, 1.0) END) AS st,
         max(CASE WHEN pr.label = 'f' THEN pr.share * coalesce(p.p, 1.0) END) AS sf
  FROM (SELECT DISTINCT id FROM va) v
  CROSS JOIN (SELECT label, share FROM model WHERE feature = '(prior)') pr
  LEFT JOIN prod p ON p.id = v.id AND p.label = pr.label
  GROUP BY v.id
)
SELECT count(*)::BIGINT AS rows,
       count_if(va.label = CASE WHEN sc.st > sc.sf THEN 't' ELSE 'f' END)::BIGINT AS correct,
       count_if(va.label = CASE WHEN sc.st > sc.sf THEN 't' ELSE 'f' END) / count(*) AS accuracy
FROM va JOIN sc ON sc.id = va.id
