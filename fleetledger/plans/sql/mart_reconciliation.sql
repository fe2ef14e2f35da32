WITH figures(source_name, n, total) AS (
    SELECT 'rental_transactions', count(*), sum(amount) FROM rentals
    UNION ALL
    SELECT 'vehicle_location_metrics', sum(total_transactions), sum(total_revenue)::DECIMAL(38, 6)
    FROM location_mart
    UNION ALL
    SELECT 'user_metrics', sum(total_transactions), sum(total_spent)::DECIMAL(38, 6) FROM user_mart
    UNION ALL
    SELECT 'daily_metrics', sum(daily_transaction_count), sum(daily_revenue) FROM daily_mart
)
SELECT source_name, coalesce(n, 0)::BIGINT AS transactions, total::DOUBLE AS revenue,
       transactions - (SELECT count(*) FROM rentals) AS excess_transactions
FROM figures
