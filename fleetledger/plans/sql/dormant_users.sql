SELECT user_id, email, city, count(rental_date) AS past_rentals,
       max(rental_date) AS last_rental_date,
       ((SELECT max(rental_date) FROM rentals) - max(rental_date))::INTEGER AS idle_days
FROM current_users LEFT JOIN rentals USING (user_id)
GROUP BY 1, 2, 3
HAVING idle_days IS NULL OR idle_days >= 180
