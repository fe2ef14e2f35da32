WITH cells AS (
    SELECT 'rental_transactions' AS table_name, column_name, text FROM rental_rows
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (uploaded_at))))
    UNION ALL
    SELECT 'vehicles', column_name, text FROM vehicle_rows
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (uploaded_at))))
    UNION ALL
    SELECT 'users', column_name, text FROM user_rows
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (uploaded_at))))
    UNION ALL
    SELECT 'locations', column_name, text FROM location_rows
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (uploaded_at))))
),
text_columns AS (
    SELECT DISTINCT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('rental_transactions', 'vehicles', 'users', 'locations')
      AND column_name <> 'uploaded_at'
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       count(text) FILTER (CASE
           WHEN column_name IN ('total_amount', 'daily_rate')
               THEN text NOT IN (SELECT text FROM amounts WHERE value IS NOT NULL)
           WHEN column_name IN ('pickup_location', 'dropoff_location_id', 'location_id')
               THEN text NOT IN (SELECT text FROM location_keys WHERE value IS NOT NULL)
           WHEN column_name IN ('rental_start_time', 'rental_end_time')
               THEN text NOT IN (SELECT text FROM times)
           WHEN column_name = 'signup_date'
               THEN text || ' 00:00:00' NOT IN (SELECT text FROM times) END) AS unreadable_count,
       max(length(text))::INTEGER AS max_length
FROM text_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY 1, 2
