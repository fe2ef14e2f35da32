WITH marked AS (
    SELECT *, uploaded_at > end_time + INTERVAL 48 HOUR AS late,
           uploaded_at > min(uploaded_at) OVER (PARTITION BY transaction_id) AS again
    FROM rentals
)
SELECT uploaded_at::DATE AS upload_date, count(*) AS rows_uploaded,
       count(*) FILTER (late) AS late_rows,
       coalesce(sum(amount) FILTER (late), 0)::DOUBLE AS late_revenue,
       count(transaction_id) FILTER (again) AS resent_rows,
       count(DISTINCT rental_date) AS dates_touched, min(rental_date) AS oldest_rental_date
FROM marked
GROUP BY ALL
