SELECT rental_date, min(amount)::DOUBLE AS min_transaction FROM rentals GROUP BY ALL
