SELECT transaction_id, round(amount, 2)::DOUBLE AS rounded_amount FROM rentals
