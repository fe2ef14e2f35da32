SELECT pickup_location, vehicle_type, location_name, total_revenue::DOUBLE AS total_revenue,
       (row_number() OVER (PARTITION BY pickup_location
            ORDER BY total_revenue DESC, vehicle_type, location_name))::INTEGER AS place
FROM location_mart
