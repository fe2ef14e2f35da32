SELECT user_id, first_name, last_name, total_spent::DOUBLE AS total_spent, total_transactions,
       total_rental_hours::DOUBLE AS total_rental_hours
FROM user_mart
ORDER BY total_spent DESC, user_id, first_name, last_name, email
LIMIT 5
