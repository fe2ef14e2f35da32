SELECT transaction_id, raw.pickup_location AS pickup_location, r.pickup_location AS location_id
FROM rentals r
