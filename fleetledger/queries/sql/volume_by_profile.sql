SELECT user_id, first_name, last_name, email, count(*) AS rentals, sum(amount)::DOUBLE AS revenue
FROM rentals LEFT JOIN user_rows USING (user_id)
GROUP BY ALL
