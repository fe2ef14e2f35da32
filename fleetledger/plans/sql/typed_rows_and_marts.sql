WITH
-- Uploaded rows, with empty text as null.
rental_rows AS (
    SELECT nullif(COLUMNS(* EXCLUDE (uploaded_at)), '') AS "\0", uploaded_at
    FROM rental_transactions
),
vehicle_rows AS (
    SELECT nullif(COLUMNS(* EXCLUDE (uploaded_at)), '') AS "\0", uploaded_at FROM vehicles
),
user_rows AS (
    SELECT nullif(COLUMNS(* EXCLUDE (uploaded_at)), '') AS "\0", uploaded_at FROM users
),
location_rows AS (
    SELECT nullif(COLUMNS(* EXCLUDE (uploaded_at)), '') AS "\0", uploaded_at FROM locations
),

-- The value of every readable text.
amounts AS (
    SELECT text, try_cast(text AS DECIMAL(18, 6)) AS value
    FROM (SELECT total_amount AS text FROM rental_rows UNION SELECT daily_rate FROM vehicle_rows)
    WHERE regexp_full_match(text, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
),
location_keys AS (
    SELECT text,
           try_cast(regexp_extract(text, '-') || '0' || regexp_extract(text, '^[^\d.]*(\d*)', 1)
                    AS INTEGER) AS value
    FROM (SELECT pickup_location AS text FROM rental_rows
          UNION SELECT dropoff_location_id FROM rental_rows
          UNION SELECT location_id FROM location_rows)
    WHERE regexp_full_match(text, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
),
times AS (
    SELECT text, try_cast(text AS TIMESTAMP) AS value
    FROM (SELECT rental_start_time AS text FROM rental_rows
          UNION SELECT rental_end_time FROM rental_rows
          UNION SELECT signup_date || ' 00:00:00' FROM user_rows)
    WHERE strftime(value, '%Y-%m-%d %H:%M:%S') = text AND year(value) BETWEEN 1 AND 9999
),

rentals AS (
    SELECT r.transaction_id, r.user_id, r.vehicle_id, p.value AS pickup_location,
           d.value AS dropoff_location_id, s.value AS start_time, e.value AS end_time,
           a.value AS amount, date_diff('second', s.value, e.value) AS seconds,
           s.value::DATE AS rental_date, date_trunc('month', s.value)::DATE AS month_start,
           r.uploaded_at, r AS raw
    FROM rental_rows r
    LEFT JOIN location_keys p ON p.text = r.pickup_location
    LEFT JOIN location_keys d ON d.text = r.dropoff_location_id
    LEFT JOIN times s ON s.text = r.rental_start_time
    LEFT JOIN times e ON e.text = r.rental_end_time
    LEFT JOIN amounts a ON a.text = r.total_amount
),
timed_rentals AS (SELECT * FROM rentals WHERE seconds > 0),
sites AS (
    SELECT l.* REPLACE (k.value AS location_id)
    FROM location_rows l JOIN location_keys k ON k.text = l.location_id
),

-- The reports of each transaction in order. One without an id is its own latest version.
rental_versions AS (
    SELECT *,
           row_number() OVER (PARTITION BY transaction_id ORDER BY uploaded_at,
               raw.user_id NULLS FIRST, raw.vehicle_id NULLS FIRST,
               raw.pickup_location NULLS FIRST, raw.dropoff_location_id NULLS FIRST,
               raw.rental_start_time NULLS FIRST, raw.rental_end_time NULLS FIRST,
               raw.total_amount NULLS FIRST) AS version,
           transaction_id IS NULL OR version = count(*) OVER (PARTITION BY transaction_id)
               AS is_latest
    FROM rentals
),

-- Each key's row from its latest upload.
current_vehicles AS (
    SELECT * FROM vehicle_rows WHERE vehicle_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY vehicle_id ORDER BY uploaded_at DESC,
        vehicle_type DESC, make DESC, model DESC, year DESC, daily_rate DESC)
),
current_users AS (
    SELECT * FROM user_rows WHERE user_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY uploaded_at DESC,
        first_name DESC, last_name DESC, email DESC, signup_date DESC, city DESC)
),
current_sites AS (
    SELECT * FROM sites
    QUALIFY 1 = row_number() OVER (PARTITION BY location_id ORDER BY uploaded_at DESC,
        location_name DESC, city DESC, state DESC, country DESC, zip_code DESC)
),

-- The marts in exact decimals. Cutting a ratio after three places leaves its rounding intact.
location_figures AS (
    SELECT pickup_location, vehicle_type,
           round(sum(amount), 2) AS total_revenue,
           count(*) AS total_transactions,
           round((trunc(sum(amount) * 1000)::HUGEINT // nullif(count(amount), 0))::BIGINT
                 * 0.001, 2) AS avg_transaction,
           max(amount) AS max_transaction,
           min(amount) AS min_transaction,
           count(DISTINCT r.vehicle_id) AS unique_vehicles_used,
           round((sum(seconds) * 1000 // (3600 * nullif(count(seconds), 0)))::BIGINT * 0.001, 2)
               AS avg_rental_duration_hours,
           round((sum(seconds) * 1000 // 3600)::BIGINT * 0.001, 2) AS total_rental_hours
    FROM rentals r LEFT JOIN vehicle_rows USING (vehicle_id)
    GROUP BY ALL
),
location_mart AS (
    SELECT f.*, location_name, city, state
    FROM location_figures f LEFT JOIN sites ON location_id = pickup_location
),
user_mart AS (
    SELECT r.user_id, first_name, last_name, email,
           count(*) AS total_transactions,
           round(sum(amount), 2) AS total_spent,
           round((trunc(sum(amount) * 1000)::HUGEINT // nullif(count(amount), 0))::BIGINT
                 * 0.001, 2) AS avg_transaction_value,
           max(amount) AS max_transaction,
           min(amount) AS min_transaction,
           round((sum(seconds) * 1000 // 3600)::BIGINT * 0.001, 2) AS total_rental_hours
    FROM rentals r LEFT JOIN user_rows USING (user_id)
    GROUP BY ALL
),
daily_mart AS (
    SELECT rental_date, count(*) AS daily_transaction_count, sum(amount) AS daily_revenue
    FROM rentals LEFT JOIN user_rows USING (user_id)
    GROUP BY ALL
),
city_mart AS (
    SELECT location_id AS pickup_location_id, city, vehicle_type,
           sum(amount) AS total_revenue,
           count(transaction_id) AS total_transactions,
           sum(amount)::DOUBLE / nullif(count(amount), 0) AS avg_transaction,
           max(amount) AS max_transaction,
           min(amount) AS min_transaction
    FROM rentals JOIN sites ON location_id = pickup_location JOIN vehicle_rows USING (vehicle_id)
    GROUP BY ALL
)
