WITH counts AS (
    SELECT pickup_location, rental_date, count(*) AS rentals
    FROM rentals WHERE pickup_location IS NOT NULL AND rental_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT pickup_location,
           min(rental_date) + unnest(range(max(latest) - min(rental_date) + 1))::INTEGER
               AS rental_date
    FROM counts, (SELECT max(rental_date) AS latest FROM counts) GROUP BY pickup_location
),
days AS (
    SELECT pickup_location, rental_date, coalesce(rentals, 0) AS rentals
    FROM calendar LEFT JOIN counts USING (pickup_location, rental_date)
)
SELECT d.pickup_location, d.rental_date, d.rentals, avg(e.rentals) AS expected_rentals,
       (d.rentals - avg(e.rentals)) / sqrt(avg(e.rentals) + 1) AS deviation
FROM (SELECT *, rental_date - 7 * unnest(range(1, 9))::INTEGER AS earlier_date FROM days) d
JOIN days e ON e.pickup_location = d.pickup_location AND e.rental_date = d.earlier_date
GROUP BY d.pickup_location, d.rental_date, d.rentals
HAVING count(*) = 8 AND abs(deviation) >= 3
