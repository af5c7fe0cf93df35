WITH cur AS (
  SELECT * REPLACE (TRY_CAST(regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE) AS price)
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), r AS (SELECT review_scores_rating AS x FROM cur WHERE review_scores_rating IS NOT NULL),
q AS (SELECT quantile_cont(x, [0, 1/3, 2/3, 1]) AS c FROM r),
cuts AS (SELECT list_distinct(c) AS c FROM q),
sorted AS (SELECT list_sort(c) AS c FROM cuts),
b AS (
  SELECT ['poor', 'average', 'good'][i] AS label, c[i] AS lower, c[i + 1] AS upper, i = len(c) - 1 AS last
  FROM sorted, range(1, 4) t(i) WHERE i < len(c)
)
SELECT label, lower, upper,
       (SELECT count(*) FROM r WHERE r.x >= b.lower AND (r.x < b.upper OR (b.last AND r.x <= b.upper)))::BIGINT AS rows
FROM b
