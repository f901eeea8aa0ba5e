SELECT make_timestamp(epoch_us(issued_at))::DATE AS issue_day, agency_id,
       count(*) FILTER (NOT late) AS on_time_resends, count(*) FILTER (late) AS late_resends,
       coalesce(sum(regular_gross_paid) FILTER (NOT late), 0) AS gross_paid
FROM (SELECT *, received_at > issued_at + INTERVAL 168 HOURS AS late FROM resends)
GROUP BY ALL
