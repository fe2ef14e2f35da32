SELECT pickup_location, location_name, vehicle_type, total_transactions
FROM location_mart
QUALIFY 1 = row_number() OVER (
    PARTITION BY pickup_location ORDER BY total_transactions DESC, vehicle_type, location_name)
