WITH cur AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)
SELECT host_id,
       count(*)::BIGINT AS listings,
       count(DISTINCT neighbourhood_cleansed)::BIGINT AS neighbourhoods,
       max(host_total_listings_count)::INTEGER AS reported
FROM cur
GROUP BY host_id
HAVING count(*) >= 10
