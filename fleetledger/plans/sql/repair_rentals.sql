WITH drafts AS (
    SELECT *,
           regexp_replace(pickup_location, '^LOC-', '') AS pickup,
           regexp_replace(dropoff_location_id, '^LOC-', '') AS drop_off,
           regexp_replace(regexp_replace(total_amount, '^\$', ''), ',(\d\d)$', '.\1') AS amount
    FROM rental_rows
),
readable_keys AS (
    SELECT text FROM (SELECT pickup AS text FROM drafts UNION SELECT drop_off FROM drafts)
    WHERE regexp_full_match(text, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
      AND trunc(try_cast(text AS DOUBLE)) BETWEEN -2147483648 AND 2147483647
),
other_times AS (
    SELECT text, strftime(value, '%Y-%m-%d %H:%M:%S') AS usual
    FROM (SELECT text, try_strptime(text, ['%Y-%m-%dT%H:%M:%SZ', '%m/%d/%Y %H:%M']) AS value
          FROM (SELECT rental_start_time AS text FROM drafts
                UNION SELECT rental_end_time FROM drafts))
    WHERE text IN (strftime(value, '%Y-%m-%dT%H:%M:%SZ'), strftime(value, '%m/%d/%Y %H:%M'))
      AND year(value) BETWEEN 1 AND 9999
),
spellings AS (
    SELECT kind, id, bool_or(listed) AS listed,
           translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS loose
    FROM (SELECT 'user' AS kind, user_id AS id, true AS listed FROM user_rows
          UNION SELECT 'vehicle', vehicle_id, true FROM vehicle_rows
          UNION SELECT 'user', user_id, false FROM rental_rows
          UNION SELECT 'vehicle', vehicle_id, false FROM rental_rows)
    GROUP BY kind, id
),
meant AS (
    SELECT a.kind, a.id, min(b.id) AS listed_id
    FROM spellings a JOIN spellings b USING (kind, loose)
    WHERE b.listed AND NOT a.listed
    GROUP BY a.kind, a.id HAVING count(*) = 1
),
mended AS (
    SELECT d AS raw, transaction_id, coalesce(u.listed_id, d.user_id) AS user_id,
           coalesce(v.listed_id, d.vehicle_id) AS vehicle_id,
           coalesce(p.text, d.pickup_location) AS pickup_location,
           coalesce(o.text, d.dropoff_location_id) AS dropoff_location_id,
           coalesce(s.usual, d.rental_start_time) AS rental_start_time,
           coalesce(e.usual, d.rental_end_time) AS rental_end_time,
           if(regexp_full_match(amount,
                                '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
                  AND try_cast(amount AS DECIMAL(18, 6)) IS NOT NULL,
              amount, d.total_amount) AS total_amount
    FROM drafts d
    LEFT JOIN meant u ON u.kind = 'user' AND u.id = d.user_id
    LEFT JOIN meant v ON v.kind = 'vehicle' AND v.id = d.vehicle_id
    LEFT JOIN readable_keys p ON p.text = pickup
    LEFT JOIN readable_keys o ON o.text = drop_off
    LEFT JOIN other_times s ON s.text = d.rental_start_time
    LEFT JOIN other_times e ON e.text = d.rental_end_time
)
SELECT * EXCLUDE (raw),
       nullif(concat_ws(',',
           if(user_id <> raw.user_id, 'user_id', NULL),
           if(vehicle_id <> raw.vehicle_id, 'vehicle_id', NULL),
           if(pickup_location <> raw.pickup_location, 'pickup_location', NULL),
           if(dropoff_location_id <> raw.dropoff_location_id, 'dropoff_location_id', NULL),
           if(rental_start_time <> raw.rental_start_time, 'rental_start_time', NULL),
           if(rental_end_time <> raw.rental_end_time, 'rental_end_time', NULL),
           if(total_amount <> raw.total_amount, 'total_amount', NULL)), '') AS repaired_columns
FROM mended
