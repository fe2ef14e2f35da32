SELECT rental_date, count(DISTINCT vehicle_id) AS unique_vehicles FROM rentals GROUP BY ALL
