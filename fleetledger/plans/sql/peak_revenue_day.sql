SELECT rental_date, daily_revenue::DOUBLE AS daily_revenue
FROM daily_mart
ORDER BY daily_revenue DESC, rental_date
LIMIT 1
