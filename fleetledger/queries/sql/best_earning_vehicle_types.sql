SELECT pickup_location, vehicle_type, location_name, total_revenue::DOUBLE AS total_revenue
FROM location_mart
QUALIFY 1 = row_number() OVER (
    PARTITION BY pickup_location ORDER BY total_revenue DESC, vehicle_type, location_name)
