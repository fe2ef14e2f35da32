SELECT transaction_id, raw.rental_start_time AS rental_start_time,
       raw.rental_end_time AS rental_end_time, epoch(start_time)::BIGINT AS start_s,
       epoch(end_time)::BIGINT AS end_s
FROM rentals
