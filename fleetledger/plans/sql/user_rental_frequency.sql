WITH dated AS (SELECT * FROM rentals WHERE user_id IS NOT NULL AND start_time IS NOT NULL),
days AS (
    SELECT user_id, rental_date, count(*) AS n,
           rental_date - lag(rental_date) OVER (PARTITION BY user_id ORDER BY rental_date) AS gap
    FROM dated GROUP BY 1, 2
),
usual AS (
    SELECT user_id, pickup_location FROM dated WHERE pickup_location IS NOT NULL GROUP BY 1, 2
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, pickup_location)
)
SELECT user_id, sum(n)::BIGINT AS rentals, count(*) AS active_days, min(rental_date) AS first_date,
       max(rental_date) AS last_date, avg(gap) AS avg_gap_days, median(gap) AS median_gap_days,
       max(gap)::INTEGER AS max_gap_days, min(pickup_location) AS usual_location
FROM days LEFT JOIN usual USING (user_id)
GROUP BY ALL
