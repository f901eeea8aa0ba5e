SELECT resend_id, record_id, r.paid - p.paid AS pay_change
FROM resends r LEFT JOIN pay_records p
    ON r.person = p.person AND r.fiscal_year = p.fiscal_year AND r.agency_id = p.agency_id
    AND p.received_at BETWEEN r.received_at - to_hours(365 * 24) AND r.received_at + to_hours(30 * 24)
