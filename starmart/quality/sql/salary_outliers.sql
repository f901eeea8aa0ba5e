WITH medians AS (
    SELECT *, median(base_salary::DECIMAL(28, 4)) OVER (PARTITION BY fiscal_year, title_code, basis) AS middle
    FROM rated_records
), spreads AS (
    SELECT *, count(*) OVER peer_group AS peers, median(abs(base_salary - middle)) OVER peer_group AS deviation
    FROM medians WINDOW peer_group AS (PARTITION BY fiscal_year, title_code, basis)
)
SELECT record_id, base_salary, peers, middle::DOUBLE AS median_rate, deviation::DOUBLE AS spread
FROM spreads WHERE peers >= 5 AND deviation > 0 AND abs(base_salary - middle) > 5 * deviation
