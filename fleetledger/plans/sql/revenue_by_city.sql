SELECT city, sum(total_revenue)::DOUBLE AS revenue
FROM city_mart
GROUP BY ALL
