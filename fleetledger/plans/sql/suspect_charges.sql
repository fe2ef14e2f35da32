WITH listings AS (
    SELECT v.vehicle_id, v.vehicle_type, v.uploaded_at AS listed_at, a.value AS rate
    FROM vehicle_rows v LEFT JOIN amounts a ON a.text = v.daily_rate
    QUALIFY 1 = row_number() OVER (PARTITION BY vehicle_id, uploaded_at
        ORDER BY vehicle_type DESC, make DESC, model DESC, year DESC, daily_rate DESC)
),
charges AS (
    SELECT r.*, vehicle_type,
           CASE WHEN rate > 0 AND seconds > 0
                THEN rate::DECIMAL(38, 6) * ((seconds + 86399) // 86400) END AS price
    FROM rentals r
    ASOF LEFT JOIN listings l ON r.vehicle_id = l.vehicle_id AND r.start_time >= l.listed_at
)
SELECT transaction_id, vehicle_id, vehicle_type, start_time, amount::DOUBLE AS total_amount,
       price::DOUBLE AS list_price,
       CASE WHEN amount < 0 THEN 'refund' WHEN amount = 0 THEN 'free' ELSE 'overcharge' END
           AS reason
FROM charges
WHERE amount <= 0 OR amount > 4 * price
