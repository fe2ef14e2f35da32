WITH listed AS (
    SELECT 'users' AS dimension, user_id AS key_value, count(*) AS n FROM user_rows GROUP BY 2
    UNION ALL SELECT 'vehicles', vehicle_id, count(*) FROM vehicle_rows GROUP BY 2
    UNION ALL SELECT 'locations', location_id::VARCHAR, count(*) FROM sites GROUP BY 2
),
used AS (
    SELECT unnest(['users', 'vehicles', 'locations']) AS dimension,
           unnest([user_id, vehicle_id, pickup_location::VARCHAR]) AS key_value, amount, uploaded_at
    FROM rentals
)
SELECT dimension, key_value, coalesce(n, 0) AS dimension_rows, count(uploaded_at) AS rentals,
       sum(amount)::DOUBLE AS revenue
FROM listed FULL JOIN used USING (dimension, key_value)
WHERE key_value IS NOT NULL AND n IS DISTINCT FROM 1
GROUP BY ALL
