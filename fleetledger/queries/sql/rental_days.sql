SELECT transaction_id, (end_time::DATE - rental_date)::INTEGER AS rental_days FROM rentals
