SELECT rental_date, count(transaction_id) AS rentals FROM rentals GROUP BY ALL
