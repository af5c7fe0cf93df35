WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), v AS (
  SELECT room_type, review_scores_rating AS x FROM cur WHERE review_scores_rating IS NOT NULL
), g AS (
  SELECT room_type, count(*) AS n, stddev_samp(x) AS sd,
         (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / 1.34 AS iqr, min(x) AS lo, max(x) AS hi
  FROM v GROUP BY room_type HAVING count(*) >= 2
), h AS (
  SELECT room_type, n, 0.9 * CASE WHEN iqr > 0 THEN least(sd, iqr) ELSE sd END * pow(n, -0.2) AS bw,
         min(lo) OVER () AS glo, max(hi) OVER () AS ghi
  FROM g
), grid AS (
  SELECT h.*, p.point, glo + (p.point - 1) * (ghi - glo) / 511 AS gx
  FROM h, range(1, 513) p(point)
)
SELECT grid.room_type, grid.point::INTEGER AS point, grid.gx AS x,
       sum(exp(-0.5 * ((grid.gx - v.x) / grid.bw) ^ 2) / sqrt(2 * pi())) / (grid.n * grid.bw) AS density
FROM grid JOIN v ON v.room_type = grid.room_type
GROUP BY grid.room_type, grid.point, grid.gx, grid.n, grid.bw
