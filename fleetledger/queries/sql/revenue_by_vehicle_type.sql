SELECT vehicle_type, sum(total_revenue)::DOUBLE AS total_revenue FROM location_mart GROUP BY ALL
