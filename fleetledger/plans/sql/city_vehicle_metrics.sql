SELECT pickup_location_id, city, vehicle_type, total_revenue::DOUBLE AS total_revenue,
       total_transactions, avg_transaction, max_transaction::DOUBLE AS max_transaction,
       min_transaction::DOUBLE AS min_transaction
FROM city_mart
