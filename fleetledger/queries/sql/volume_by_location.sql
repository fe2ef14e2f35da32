SELECT pickup_location, location_name, city, state, n AS rentals, total::DOUBLE AS revenue
FROM (SELECT pickup_location, count(*) AS n, sum(amount) AS total FROM rentals GROUP BY ALL)
LEFT JOIN sites ON location_id = pickup_location
