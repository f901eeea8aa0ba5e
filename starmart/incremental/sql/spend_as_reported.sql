WITH cut_offs AS (SELECT make_date(range, 1, 1) AS as_of FROM range(2016, 2027)),
known_records AS (FROM pay_records JOIN cut_offs ON epoch_us(received_at) < epoch_us(as_of)),
known_winners AS (
    FROM usable_resends JOIN cut_offs ON epoch_us(received_at) < epoch_us(as_of)
    QUALIFY row_number() OVER (PARTITION BY as_of, person, fiscal_year, agency_id
                               ORDER BY issued_at DESC, resend_id DESC) = 1
)
SELECT as_of, fiscal_year, agency_id, count(*) AS records, sum(paid) AS pay
FROM (
    FROM known_records ANTI JOIN known_winners USING (as_of, person, fiscal_year, agency_id)
    UNION ALL BY NAME FROM known_winners
)
WHERE fiscal_year IS NOT NULL AND agency_id IS NOT NULL
GROUP BY ALL
