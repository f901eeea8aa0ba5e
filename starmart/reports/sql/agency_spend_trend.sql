WITH years AS (
    SELECT agency_id, fiscal_year, sum(paid) AS pay FROM pay_records
    WHERE agency_id IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ALL
)
SELECT y.*, p.pay AS previous_pay, CASE WHEN p.pay > 0 THEN (y.pay - p.pay)::DOUBLE / p.pay::DOUBLE END AS growth,
       y.pay::DOUBLE / nullif(sum(y.pay) OVER (PARTITION BY y.fiscal_year), 0)::DOUBLE AS year_share,
       sum(y.pay) OVER (PARTITION BY y.agency_id ORDER BY y.fiscal_year) AS running_pay
FROM years y LEFT JOIN years p ON p.agency_id = y.agency_id AND p.fiscal_year = y.fiscal_year::BIGINT - 1
