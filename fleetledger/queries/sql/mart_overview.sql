WITH figures(breakdown, label, n, total) AS (
    SELECT 'state', state, total_transactions, total_revenue::DECIMAL(38, 6) FROM location_mart
    UNION ALL
    SELECT 'renters', if(total_transactions > 1, 'returning', 'one-time'), total_transactions,
           total_spent::DECIMAL(38, 6)
    FROM user_mart
    UNION ALL
    SELECT 'year', year(rental_date)::VARCHAR, daily_transaction_count, daily_revenue
    FROM daily_mart
)
SELECT breakdown, label, sum(n)::BIGINT AS rentals, sum(total)::DOUBLE AS revenue
FROM figures
GROUP BY ALL
