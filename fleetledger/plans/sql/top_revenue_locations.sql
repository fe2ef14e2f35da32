SELECT pickup_location, location_name, city, state, sum(total_revenue)::DOUBLE AS total_revenue
FROM location_mart
GROUP BY ALL
ORDER BY 5 DESC, 1, 2, 3, 4
LIMIT 5
