SELECT rental_date, daily_transaction_count, daily_revenue::DOUBLE AS daily_revenue
FROM daily_mart
