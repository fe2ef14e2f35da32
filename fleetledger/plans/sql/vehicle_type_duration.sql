SELECT vehicle_type,
       round((sum(seconds) * 1000 // (3600 * nullif(count(seconds), 0)))::BIGINT * 0.001, 2)::DOUBLE
           AS avg_rental_duration_hours,
       round((sum(seconds) * 1000 // 3600)::BIGINT * 0.001, 2)::DOUBLE AS total_rental_hours
FROM rentals LEFT JOIN vehicle_rows USING (vehicle_id)
GROUP BY ALL
