SELECT transaction_id, amount::DOUBLE AS amount FROM rentals ORDER BY 2 DESC, 1 LIMIT 10
