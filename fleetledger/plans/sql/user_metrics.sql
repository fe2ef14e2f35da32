SELECT user_id, first_name, last_name, email, total_transactions,
       total_spent::DOUBLE AS total_spent, avg_transaction_value::DOUBLE AS avg_transaction_value,
       max_transaction::DOUBLE AS max_transaction, min_transaction::DOUBLE AS min_transaction,
       total_rental_hours::DOUBLE AS total_rental_hours
FROM user_mart
