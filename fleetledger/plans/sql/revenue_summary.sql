SELECT pickup_location, sum(total_revenue)::DOUBLE AS total_rev
FROM location_mart
GROUP BY ALL
ORDER BY total_rev DESC, pickup_location
LIMIT 5
