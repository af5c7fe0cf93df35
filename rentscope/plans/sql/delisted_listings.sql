WITH p AS (SELECT DISTINCT id, scrape_id FROM listings),
r AS (SELECT scrape_id, lead(scrape_id) OVER (ORDER BY scrape_id) AS next_scrape_id FROM (SELECT DISTINCT scrape_id FROM p))
SELECT p.id, p.scrape_id, r.next_scrape_id
FROM p JOIN r USING (scrape_id)
WHERE r.next_scrape_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM p q WHERE q.id = p.id AND q.scrape_id = r.next_scrape_id)
