SELECT transaction_id, epoch(start_time)::BIGINT AS start_s FROM rentals ORDER BY 2, 1
