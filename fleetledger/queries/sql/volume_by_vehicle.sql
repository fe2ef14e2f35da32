SELECT vehicle_id, vehicle_type, count(*) AS rentals, sum(amount)::DOUBLE AS revenue
FROM rentals LEFT JOIN vehicle_rows USING (vehicle_id)
GROUP BY ALL
