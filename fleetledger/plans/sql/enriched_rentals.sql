SELECT transaction_id, r.user_id, r.vehicle_id, pickup_location, dropoff_location_id, rental_date,
       seconds / 3600 AS rental_duration_hours, amount::DOUBLE AS total_amount,
       vehicle_type, make, model, u.city AS user_city, p.city AS pickup_city,
       p.state AS pickup_state, d.city AS dropoff_city
FROM rentals r
LEFT JOIN current_vehicles USING (vehicle_id)
LEFT JOIN current_users u USING (user_id)
LEFT JOIN current_sites p ON p.location_id = pickup_location
LEFT JOIN current_sites d ON d.location_id = dropoff_location_id
