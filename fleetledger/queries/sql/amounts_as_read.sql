SELECT transaction_id, raw.total_amount AS total_amount, amount::DOUBLE AS amount FROM rentals
