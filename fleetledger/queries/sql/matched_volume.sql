SELECT pickup_location, city, vehicle_type, count(*) AS rentals, sum(amount)::DOUBLE AS revenue
FROM rentals JOIN sites ON location_id = pickup_location JOIN vehicle_rows USING (vehicle_id)
GROUP BY ALL
