SELECT column_name AS "column", ordinal_position::INTEGER AS position,
       CASE WHEN column_name IN ('host_is_superhost', 'instant_bookable') THEN 'logical'
            WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numeric'
            WHEN data_type IN ('DATE') OR data_type LIKE 'TIMESTAMP%' THEN 'date'
            ELSE 'text' END AS kind
FROM information_schema.columns WHERE table_name = 'listings'
