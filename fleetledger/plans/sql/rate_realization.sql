WITH listings AS (
    SELECT vehicle_id, uploaded_at AS since, vehicle_type, value AS rate
    FROM vehicle_rows LEFT JOIN amounts ON text = daily_rate
    QUALIFY 1 = row_number() OVER (PARTITION BY vehicle_id, uploaded_at
        ORDER BY vehicle_type DESC, make DESC, model DESC, year DESC, daily_rate DESC)
)
SELECT vehicle_type, month_start, count(*) AS rentals, sum(amount)::DOUBLE AS charged_revenue,
       sum(rate * ((seconds + 86399) // 86400))::DOUBLE AS list_revenue,
       charged_revenue / list_revenue AS realization
FROM timed_rentals r ASOF JOIN listings l ON l.vehicle_id = r.vehicle_id AND start_time >= since
WHERE amount IS NOT NULL AND rate > 0
GROUP BY 1, 2
