SELECT rental_date, sum(amount)::DOUBLE AS revenue, sum(seconds) / 3600 AS rental_hours
FROM rentals
GROUP BY ALL
