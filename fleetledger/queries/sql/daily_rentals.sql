SELECT rental_date, count(*) AS rentals FROM rentals GROUP BY ALL
