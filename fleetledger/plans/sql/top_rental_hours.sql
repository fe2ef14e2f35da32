SELECT pickup_location, location_name, vehicle_type,
       total_rental_hours::DOUBLE AS total_rental_hours
FROM location_mart
ORDER BY total_rental_hours DESC, pickup_location, vehicle_type, location_name
LIMIT 5
