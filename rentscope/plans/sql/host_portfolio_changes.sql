WITH p AS (SELECT DISTINCT host_id, id, scrape_id FROM listings),
r AS (
  SELECT scrape_id,
         lag(scrape_id) OVER (ORDER BY scrape_id) AS prev_id,
         lead(scrape_id) OVER (ORDER BY scrape_id) AS next_id
  FROM (SELECT DISTINCT scrape_id FROM p)
),
held AS (
  SELECT p.host_id, p.scrape_id, count(*) AS listings,
         count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM p q
           WHERE q.host_id IS NOT DISTINCT FROM p.host_id AND q.id = p.id AND q.scrape_id = r.prev_id
         )) AS added
  FROM p JOIN r USING (scrape_id)
  GROUP BY p.host_id, p.scrape_id
),
gone AS (
  SELECT p.host_id, r.next_id AS scrape_id, count(*) AS removed
  FROM p JOIN r USING (scrape_id)
  WHERE r.next_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM p q
    WHERE q.host_id IS NOT DISTINCT FROM p.host_id AND q.id = p.id AND q.scrape_id = r.next_id
  )
  GROUP BY p.host_id, r.next_id
),
both_sides AS (
  SELECT coalesce(h.host_id, g.host_id) AS host_id, coalesce(h.scrape_id, g.scrape_id) AS scrape_id,
         coalesce(h.listings, 0) AS listings, coalesce(h.added, 0) AS added, coalesce(g.removed, 0) AS removed
  FROM held h FULL JOIN gone g
    ON h.host_id IS NOT DISTINCT FROM g.host_id AND h.scrape_id = g.scrape_id
)
SELECT b.host_id, b.scrape_id, b.listings,
       CASE WHEN r.prev_id IS NULL THEN NULL ELSE b.added END AS added,
       CASE WHEN r.prev_id IS NULL THEN NULL ELSE b.removed END AS removed
FROM both_sides b JOIN r USING (scrape_id)
