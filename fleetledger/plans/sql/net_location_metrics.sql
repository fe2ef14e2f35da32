SELECT pickup_location, location_name, city, state, vehicle_type,
       round(sum(amount), 2)::DOUBLE AS total_revenue,
       count(*) AS total_transactions,
       round((trunc(sum(amount) * 1000)::HUGEINT // nullif(count(amount), 0))::BIGINT * 0.001, 2)
           ::DOUBLE AS avg_transaction,
       max(amount)::DOUBLE AS max_transaction,
       min(amount)::DOUBLE AS min_transaction,
       count(DISTINCT r.vehicle_id) AS unique_vehicles_used,
       round((sum(seconds) * 1000 // (3600 * nullif(count(seconds), 0)))::BIGINT * 0.001, 2)
           ::DOUBLE AS avg_rental_duration_hours,
       round((sum(seconds) * 1000 // 3600)::BIGINT * 0.001, 2)::DOUBLE AS total_rental_hours
FROM rental_versions r
LEFT JOIN current_vehicles USING (vehicle_id)
LEFT JOIN current_sites ON location_id = pickup_location
WHERE is_latest
GROUP BY ALL
