SELECT transaction_id, seconds / 3600 AS rental_duration_hours FROM rentals
