SELECT transaction_id, rental_date FROM rentals
