SELECT user_id, first_name, last_name, total_transactions,
       total_rental_hours::DOUBLE AS total_rental_hours, total_spent::DOUBLE AS total_spent
FROM user_mart
ORDER BY total_transactions DESC, user_id, first_name, last_name, email
LIMIT 5
