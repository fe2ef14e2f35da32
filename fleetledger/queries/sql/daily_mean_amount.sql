SELECT rental_date, sum(amount)::DOUBLE / nullif(count(amount), 0) AS avg_transaction
FROM rentals
GROUP BY ALL
