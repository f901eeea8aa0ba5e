SELECT record_id, paid AS pay, sum(abs(paid)) OVER (ORDER BY record_id) AS running_total,
       (floor(running_total + 500000)::HUGEINT // 1000000
           - floor(running_total - abs(paid) + 500000)::HUGEINT // 1000000)::BIGINT AS hits
FROM pay_records QUALIFY hits > 0
