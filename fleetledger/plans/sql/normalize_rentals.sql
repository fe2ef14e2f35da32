SELECT transaction_id, user_id, vehicle_id, pickup_location,
       raw.dropoff_location_id AS dropoff_location_id,
       epoch(start_time)::BIGINT AS rental_start_time, epoch(end_time)::BIGINT AS rental_end_time,
       amount::DOUBLE AS total_amount, seconds / 3600 AS rental_duration_hours, rental_date
FROM rentals
