WITH d AS (SELECT DISTINCT id, scrape_id, neighbourhood_cleansed FROM listings)
SELECT neighbourhood_cleansed, count(*)::BIGINT AS rows
FROM d
WHERE neighbourhood_cleansed IS NULL
   OR neighbourhood_cleansed NOT IN (SELECT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL)
GROUP BY neighbourhood_cleansed
