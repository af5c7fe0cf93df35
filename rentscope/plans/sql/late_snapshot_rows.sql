WITH a AS (
  SELECT id, scrape_id, min(ingested_at) AS ingested_at FROM listings GROUP BY id, scrape_id
)
SELECT a.id, a.scrape_id, a.ingested_at,
       (SELECT min(b.ingested_at) FROM a b WHERE b.id = a.id AND b.scrape_id > a.scrape_id) AS newer_ingested_at
FROM a
WHERE (SELECT min(b.ingested_at) FROM a b WHERE b.id = a.id AND b.scrape_id > a.scrape_id) < a.ingested_at
