SELECT l_suppkey, l_partkey, s_name, p_name,
       coalesce(sum(try_cast(l_quantity::VARCHAR AS DECIMAL(18, 2))), 0) AS l_quantity,
       coalesce(sum(try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2))), 0) AS l_extendedprice
FROM lineitem LEFT JOIN supplier ON l_suppkey = s_suppkey LEFT JOIN part ON l_partkey = p_partkey
WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL
GROUP BY ALL
