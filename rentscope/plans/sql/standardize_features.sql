WITH cur AS (
  SELECT * REPLACE (TRY_CAST(regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE) AS price)
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), s AS (
  SELECT *, CASE WHEN row_number() OVER (ORDER BY md5('699:' || id::VARCHAR), id) <= (SELECT count(*) FROM cur) * 6 // 10 THEN 'train' ELSE 'valid' END AS split FROM cur
), st AS (
  SELECT avg(host_total_listings_count) AS m_host_total_listings_count, stddev_samp(host_total_listings_count) AS s_host_total_listings_count, avg(accommodates) AS m_accommodates, stddev_samp(accommodates) AS s_accommodates, avg(beds) AS m_beds, stddev_samp(beds) AS s_beds, avg(number_of_reviews) AS m_number_of_reviews, stddev_samp(number_of_reviews) AS s_number_of_reviews, avg(calculated_host_listings_count_entire_homes) AS m_calculated_host_listings_count_entire_homes, stddev_samp(calculated_host_listings_count_entire_homes) AS s_calculated_host_listings_count_entire_homes, avg(availability_90) AS m_availability_90, stddev_samp(availability_90) AS s_availability_90 FROM s WHERE split = 'train'
)
SELECT id, split, CASE WHEN host_total_listings_count IS NULL THEN NULL WHEN s_host_total_listings_count IS NULL OR s_host_total_listings_count = 0 THEN 0.0 ELSE (host_total_listings_count - m_host_total_listings_count) / s_host_total_listings_count END AS host_total_listings_count, CASE WHEN accommodates IS NULL THEN NULL WHEN s_accommodates IS NULL OR s_accommodates = 0 THEN 0.0 ELSE (accommodates - m_accommodates) / s_accommodates END AS accommodates, CASE WHEN beds IS NULL THEN NULL WHEN s_beds IS NULL OR s_beds = 0 THEN 0.0 ELSE (beds - m_beds) / s_beds END AS beds, CASE WHEN number_of_reviews IS NULL THEN NULL WHEN s_number_of_reviews IS NULL OR s_number_of_reviews = 0 THEN 0.0 ELSE (number_of_reviews - m_number_of_reviews) / s_number_of_reviews END AS number_of_reviews, CASE WHEN calculated_host_listings_count_entire_homes IS NULL THEN NULL WHEN s_calculated_host_listings_count_entire_homes IS NULL OR s_calculated_host_listings_count_entire_homes = 0 THEN 0.0 ELSE (calculated_host_listings_count_entire_homes - m_calculated_host_listings_count_entire_homes) / s_calculated_host_listings_count_entire_homes END AS calculated_host_listings_count_entire_homes, CASE WHEN availability_90 IS NULL THEN NULL WHEN s_availability_90 IS NULL OR s_availability_90 = 0 THEN 0.0 ELSE (availability_90 - m_availability_90) / s_availability_90 END AS availability_90
FROM s, st
