WITH cur AS (
  SELECT * REPLACE (TRY_CAST(regexp_replace(regexp_replace(price, '^\s+|\s+$', '', 'g'), '[$,]', '', 'g') AS DOUBLE) AS price)
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
), st AS (
  SELECT avg(bedrooms) AS m_bedrooms, stddev_samp(bedrooms) AS s_bedrooms, avg(price) AS m_price, stddev_samp(price) AS s_price, avg(minimum_nights) AS m_minimum_nights, stddev_samp(minimum_nights) AS s_minimum_nights, avg(maximum_minimum_nights) AS m_maximum_minimum_nights, stddev_samp(maximum_minimum_nights) AS s_maximum_minimum_nights, avg(availability_30) AS m_availability_30, stddev_samp(availability_30) AS s_availability_30, avg(availability_60) AS m_availability_60, stddev_samp(availability_60) AS s_availability_60, avg(availability_90) AS m_availability_90, stddev_samp(availability_90) AS s_availability_90, avg(availability_365) AS m_availability_365, stddev_samp(availability_365) AS s_availability_365 FROM cur
)
SELECT id, CASE WHEN bedrooms IS NULL THEN NULL WHEN s_bedrooms IS NULL OR s_bedrooms = 0 THEN 0.0 ELSE (bedrooms - m_bedrooms) / s_bedrooms END AS bedrooms, CASE WHEN price IS NULL THEN NULL WHEN s_price IS NULL OR s_price = 0 THEN 0.0 ELSE (price - m_price) / s_price END AS price, CASE WHEN minimum_nights IS NULL THEN NULL WHEN s_minimum_nights IS NULL OR s_minimum_nights = 0 THEN 0.0 ELSE (minimum_nights - m_minimum_nights) / s_minimum_nights END AS minimum_nights, CASE WHEN maximum_minimum_nights IS NULL THEN NULL WHEN s_maximum_minimum_nights IS NULL OR s_maximum_minimum_nights = 0 THEN 0.0 ELSE (maximum_minimum_nights - m_maximum_minimum_nights) / s_maximum_minimum_nights END AS maximum_minimum_nights, CASE WHEN availability_30 IS NULL THEN NULL WHEN s_availability_30 IS NULL OR s_availability_30 = 0 THEN 0.0 ELSE (availability_30 - m_availability_30) / s_availability_30 END AS availability_30, CASE WHEN availability_60 IS NULL THEN NULL WHEN s_availability_60 IS NULL OR s_availability_60 = 0 THEN 0.0 ELSE (availability_60 - m_availability_60) / s_availability_60 END AS availability_60, CASE WHEN availability_90 IS NULL THEN NULL WHEN s_availability_90 IS NULL OR s_availability_90 = 0 THEN 0.0 ELSE (availability_90 - m_availability_90) / s_availability_90 END AS availability_90, CASE WHEN availability_365 IS NULL THEN NULL WHEN s_availability_365 IS NULL OR s_availability_365 = 0 THEN 0.0 ELSE (availability_365 - m_availability_365) / s_availability_365 END AS availability_365
FROM cur, st
