SELECT pickup_location, rental_date, count(*) AS rentals, sum(amount)::DOUBLE AS revenue
FROM rentals
GROUP BY ALL
