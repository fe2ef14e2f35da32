SELECT pickup_location,
       round(sum(amount), 2)::DOUBLE AS total_revenue,
       count(*) AS total_transactions,
       round((trunc(sum(amount) * 1000)::HUGEINT // nullif(count(amount), 0))::BIGINT * 0.001, 2)
           ::DOUBLE AS avg_transaction,
       max(amount)::DOUBLE AS max_transaction,
       min(amount)::DOUBLE AS min_transaction,
       count(DISTINCT vehicle_id) AS unique_vehicles_used,
       round((sum(days) * 1000 // nullif(count(days), 0))::BIGINT * 0.001, 2)::DOUBLE
           AS avg_rental_days,
       sum(days)::BIGINT AS total_rental_days
FROM (SELECT *, end_time::DATE - rental_date AS days FROM rentals)
GROUP BY ALL
