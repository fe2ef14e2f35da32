SELECT rental_date, max(amount)::DOUBLE AS max_transaction FROM rentals GROUP BY ALL
